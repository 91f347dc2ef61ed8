-- The extra row without an id gives every column a row, also in an empty table.
WITH cells AS (
    FROM (SELECT * EXCLUDE (shard) FROM assessor_roll UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
tops AS (
    SELECT column_name, cell AS top_value, count(*) AS n FROM cells WHERE cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, cell) = 1
)
SELECT column_name, count(row_id) - count(cell) AS null_count, count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(number(cell)) AS number_count, count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length, max(top_value) AS top_value, coalesce(max(n), 0) AS top_count
FROM cells LEFT JOIN tops USING (column_name)
GROUP BY column_name
