-- uses: assessor_roll_ingest
SELECT * FROM assessor_roll_ingest
WHERE row_id IN (SELECT max(row_id) FROM assessor_roll_ingest WHERE parcel_no IS NOT NULL GROUP BY parcel_no)
