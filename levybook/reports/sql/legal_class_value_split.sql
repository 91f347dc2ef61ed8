-- uses: current_parcels
WITH slots AS (
    SELECT parcel_no, tax_area_code, true AS is_land, land_full_cash_value AS base,
        unnest([land_1st, land_2nd, land_3rd, land_4th]) AS class_code,
        unnest([land_ratio_1st, land_ratio_2nd, land_ratio_3rd, land_ratio_4th]) AS ratio
    FROM current_parcels
    UNION ALL
    SELECT parcel_no, tax_area_code, false, imp_full_cash_value,
        unnest([improvement_1st, improvement_2nd, improvement_3rd, improvement_4th]),
        unnest([improvement_ratio_1st, improvement_ratio_2nd, improvement_ratio_3rd, improvement_ratio_4th])
    FROM current_parcels
)
SELECT tax_area_code, class_code, count(DISTINCT parcel_no) AS parcel_count,
    sum(if(is_land, worth, 0)) AS land_value, sum(if(is_land, 0, worth)) AS improvement_value
FROM (SELECT *, number(base) * number(ratio) / 100 AS worth FROM slots)
WHERE class_code IS NOT NULL AND worth IS NOT NULL
GROUP BY ALL
