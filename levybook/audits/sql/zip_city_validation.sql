-- uses: assessor_roll_ingest
SELECT row_id, parcel_no, situs_zip, situs_city, min(city) AS zip_city, min(state_id) AS state_id,
    CASE WHEN tidied(situs_zip) IS NULL THEN 'missing_zip' WHEN count(zip) = 0 THEN 'unknown_zip'
        WHEN tidied(situs_city) IS NULL THEN 'missing_city'
        WHEN bool_or(tidied(city) = tidied(situs_city)) THEN 'ok' ELSE 'city_mismatch' END AS status
FROM assessor_roll_ingest LEFT JOIN zip_codes ON nullif(trim(zip, ' '), '') = trim(situs_zip, ' ')
GROUP BY row_id, parcel_no, situs_zip, situs_city
