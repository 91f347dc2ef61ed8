-- uses: current_parcels
WITH places AS (
    SELECT nullif(trim(zip, ' '), '') AS zip, min(state_id) AS state, min(county_name) AS county FROM zip_codes
    GROUP BY ALL
),
parcels AS (
    SELECT site.zip, CASE WHEN mail.zip IS NULL THEN 0 WHEN mail.zip = site.zip THEN 1
        WHEN mail.state = site.state AND mail.county = site.county THEN 2
        WHEN mail.state = site.state THEN 3 ELSE 4 END AS ring
    FROM current_parcels
    JOIN places site ON site.zip = trim(situs_zip, ' ')
    LEFT JOIN places mail ON mail.zip = left(trim(owners_zip_code, ' '), 5)
)
SELECT zip, count(*) AS parcel_count, count(*) FILTER (ring = 0) AS unknown_count,
    count(*) FILTER (ring = 1) AS same_zip_count, count(*) FILTER (ring = 2) AS same_county_count,
    count(*) FILTER (ring = 3) AS same_state_count, count(*) FILTER (ring = 4) AS elsewhere_count
FROM parcels
GROUP BY zip
