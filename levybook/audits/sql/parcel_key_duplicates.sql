-- uses: assessor_roll_ingest
SELECT parcel_no, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT owners_name) AS owner_count, count(DISTINCT property_use_code) AS code_count,
    owner_count > 1 OR code_count > 1 AS conflict, arg_max_null(owners_name, row_id) AS latest_owner
FROM assessor_roll_ingest
WHERE parcel_no IS NOT NULL
GROUP BY parcel_no
HAVING count(*) > 1
