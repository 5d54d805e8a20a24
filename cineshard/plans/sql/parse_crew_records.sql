SELECT
    id AS movie_id, record_no::INTEGER AS record_no,
    r ->> 'credit_id' AS credit_id, r ->> 'department' AS department, r ->> 'gender' AS gender,
    r ->> 'id' AS person_id, r ->> 'job' AS job, r ->> 'name' AS name,
    r ->> 'profile_path' AS profile_path
FROM (
    SELECT id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
    FROM credits JOIN record_cells ON cell = crew_list
)
