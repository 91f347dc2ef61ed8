-- uses: measurable_parcels
SELECT CASE grouping(major_category, minor_category) WHEN 0 THEN 'minor' WHEN 1 THEN 'major' ELSE 'all' END
        AS level,
    major_category, minor_category, count(*) AS row_count, sum(tax) AS total_tax, sum(acres_clean) AS total_acres,
    total_tax / total_acres AS tax_per_acre
FROM measurable_parcels
GROUP BY ROLLUP (major_category, minor_category)
HAVING count(*) > 0
