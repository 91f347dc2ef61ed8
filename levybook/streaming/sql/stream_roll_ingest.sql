-- uses: assessor_roll_ingest
SELECT parcel_no, row_id, situs_zip, owners_name, property_use_code, acres_clean,
    count(*) OVER (PARTITION BY parcel_no) AS version_count
FROM assessor_roll_ingest
WHERE parcel_no IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY parcel_no)
