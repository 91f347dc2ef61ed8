-- uses: treasurer_tax_validation, current_parcels, code_categories
WITH taxes AS (
    SELECT DISTINCT ON (parcel_no) parcel_no, tax_2023::DOUBLE AS tax, treasurer_verified
    FROM treasurer_tax_validation
    WHERE tax_2023 IS NOT NULL
    ORDER BY treasurer_verified DESC, tax DESC
), shapes AS (
    SELECT DISTINCT ON (apn) apn AS parcel_no, nullif(puc, '') AS puc, nullif(city, '') AS city
    FROM parcel_layer
    ORDER BY objectid DESC
), tracts AS (
    SELECT apn AS parcel_no, min(tractce) AS tractce
    FROM census_tracts
    WHERE tractce != ''
    GROUP BY apn
    HAVING count(DISTINCT tractce) = 1
), parcels AS (
    SELECT *, coalesce(puc, property_use_code) AS final_code
    FROM current_parcels JOIN taxes USING (parcel_no)
    LEFT JOIN shapes USING (parcel_no) LEFT JOIN tracts USING (parcel_no)
)
SELECT parcel_no, situs_zip, final_code AS property_use_code, acres_clean, tax,
    tax / nullif(acres_clean, 0) AS tax_per_acre, treasurer_verified, land_1st || '.' || land_ratio_1st AS legal_class,
    coalesce(city, situs_city) AS city, coalesce(minor, 'N/A') AS minor_category,
    if(major = 'TBD', 'Other', major) AS major_category, tractce
FROM parcels JOIN code_categories ON code = whole_number(final_code)
WHERE major NOT IN ('Government', 'Agricultural')
