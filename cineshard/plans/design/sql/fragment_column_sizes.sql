-- Percentages are rounded half up in whole numbers, where no tie can be missed.
SELECT site, fragment, column_name, bytes, (20000 * bytes + whole) // (2 * whole) / 100 AS pct
FROM (
    SELECT site, fragment::INTEGER AS fragment, column_name, sum(strlen(cell))::BIGINT AS bytes,
           sum(sum(strlen(cell))) OVER (PARTITION BY site) AS whole
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fragment_rows)
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (site, fragment))))
    GROUP BY site, fragment, column_name
)
