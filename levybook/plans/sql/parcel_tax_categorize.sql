-- uses: treasurer_tax_validation, assessor_roll_ingest, parcel_layer_ingest
-- uses: code_categories, unambiguous_parcel_tracts
SELECT v.* REPLACE (coalesce(puc, v.property_use_code) AS property_use_code),
    land_1st || '.' || land_ratio_1st AS legal_class, coalesce(l.city, situs_city) AS city,
    coalesce(minor, 'N/A') AS minor_category, if(major = 'TBD', 'Other', major) AS major_category,
    nullif(tractce, '') AS tractce
FROM treasurer_tax_validation v
JOIN assessor_roll_ingest r ON r.parcel_no = v.parcel_no
LEFT JOIN parcel_layer_ingest l ON l.parcel_no = v.parcel_no
JOIN zip_codes ON nullif(trim(zip, ' '), '') = trim(v.situs_zip, ' ')
JOIN code_categories ON code = if(puc IS NULL, whole_number(v.property_use_code), whole_number(puc))
LEFT JOIN unambiguous_parcel_tracts t ON t.parcel_no = v.parcel_no
WHERE major NOT IN ('Government', 'Agricultural')
