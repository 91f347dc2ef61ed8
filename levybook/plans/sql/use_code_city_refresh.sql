-- uses: assessor_roll_ingest
WITH newest AS (
    SELECT * FROM parcel_layer QUALIFY row_number() OVER (PARTITION BY apn ORDER BY objectid DESC) = 1
),
merged AS (
    SELECT row_id, parcel_no, property_use_code AS old_use_code, situs_city AS old_city,
        coalesce(nullif(puc, ''), property_use_code) AS new_code, coalesce(nullif(city, ''), situs_city) AS city
    FROM assessor_roll_ingest LEFT JOIN newest ON apn = parcel_no
)
SELECT row_id, parcel_no, old_use_code, new_code AS property_use_code,
    new_code IS DISTINCT FROM old_use_code AS code_changed, old_city, city,
    city IS DISTINCT FROM old_city AS city_changed
FROM merged
