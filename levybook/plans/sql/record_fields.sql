-- One row per record of a known type and field of its layout, with its text and, if numeric, its value.
-- uses: treasurer_record_split
WITH placed AS (
    SELECT *, (sum(width) OVER (PARTITION BY rec_type ORDER BY field_no) - width + 1)::INTEGER AS start
    FROM record_layouts
),
sliced AS (
    SELECT line_id, record_no, rec_type, field_no, field_name, decimals, substr(record, start, width) AS slice,
        left(record, 8) AS parcel_key, left(record, 8) || trim(substr(record, 9, 1), ' ') AS parcel_no,
        substr(record, 14, 6) AS area_code
    FROM treasurer_record_split JOIN placed ON rec_type = substr(record, 12, 2)
)
SELECT *, (whole_number(slice) * CASE decimals WHEN 2 THEN 0.01 WHEN 4 THEN 0.0001 END)::DECIMAL(18,4) AS amount,
    field_name LIKE '%\_tax' ESCAPE '\' AND field_name NOT LIKE '%half%' AS is_levy,
    field_name LIKE '%state_aid%' AS is_aid
FROM sliced
