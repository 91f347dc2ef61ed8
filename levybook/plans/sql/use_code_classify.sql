-- uses: code_categories
SELECT objectid, apn, puc, coalesce(minor, 'N/A') AS minor_category, major AS major_category,
    coalesce(major NOT IN ('Government', 'Agricultural'), false) AS productive
FROM parcel_layer LEFT JOIN code_categories ON code = whole_number(puc)
