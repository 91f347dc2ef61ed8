-- uses: assessor_roll_ingest
SELECT parcel_no, row_id, field, lag(value) OVER delivered AS old_value, value AS new_value
FROM assessor_roll_ingest UNPIVOT INCLUDE NULLS (
    value FOR field IN (COLUMNS(* EXCLUDE (row_id, parcel_no, property_use_code_major, acres_clean))))
WHERE parcel_no IS NOT NULL
WINDOW delivered AS (PARTITION BY parcel_no, field ORDER BY row_id)
QUALIFY row_number() OVER delivered > 1 AND old_value IS DISTINCT FROM new_value
