-- uses: assessor_roll_ingest
WITH known AS (SELECT DISTINCT trim(zip, ' ') AS zip FROM zip_codes WHERE trim(zip, ' ') != ''),
mapped AS (
    SELECT apn AS parcel_no, min(zip) AS layer_zip FROM parcel_layer JOIN known ON zip = trim(zipcode, ' ')
    GROUP BY ALL
),
elected AS (
    SELECT book, "map", zip AS sheet_zip FROM assessor_roll_ingest JOIN known ON zip = trim(situs_zip, ' ')
    GROUP BY book, "map", zip
    QUALIFY row_number() OVER (PARTITION BY book, "map" ORDER BY count(*) DESC, zip) = 1
)
SELECT row_id, parcel_no, situs_zip, coalesce(layer_zip, sheet_zip) AS repaired_zip,
    CASE WHEN layer_zip IS NOT NULL THEN 'layer' WHEN sheet_zip IS NOT NULL THEN 'sheet' ELSE 'none' END AS source
FROM assessor_roll_ingest LEFT JOIN mapped USING (parcel_no) LEFT JOIN elected USING (book, "map")
WHERE NOT EXISTS (SELECT * FROM known WHERE zip = trim(situs_zip, ' '))
