SELECT apn, count(*) AS row_count, count(DISTINCT tractce) AS tract_count,
    string_agg(DISTINCT tractce, ',' ORDER BY tractce) AS tracts, tract_count > 1 AS conflict
FROM census_tracts
WHERE apn IS NOT NULL
GROUP BY apn
HAVING count(*) > 1
