SELECT
    id AS movie_id, record_no::INTEGER AS record_no,
    r ->> 'cast_id' AS cast_id, r ->> 'character' AS character_name,
    r ->> 'credit_id' AS credit_id, r ->> 'gender' AS gender, r ->> 'id' AS person_id,
    r ->> 'name' AS name, r ->> 'order' AS billing_order, r ->> 'profile_path' AS profile_path
FROM (
    SELECT id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
    FROM credits JOIN record_cells ON cell = cast_list
)
