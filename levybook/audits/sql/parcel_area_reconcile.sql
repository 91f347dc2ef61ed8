-- uses: current_parcels
WITH mapped AS (
    SELECT apn AS parcel_no, shape_area / 43560 AS map_acres FROM parcel_layer
    QUALIFY objectid = max(objectid) OVER (PARTITION BY apn)
)
SELECT parcel_no, acres_clean AS roll_acres, map_acres,
    if(acres_clean > 0, 100 * (acres_clean - map_acres) / map_acres, NULL) AS gap_percent
FROM current_parcels JOIN mapped USING (parcel_no)
WHERE map_acres > 0 AND isfinite(map_acres) AND (gap_percent IS NULL OR abs(gap_percent) > 10)
