-- uses: measurable_parcels
SELECT tractce, count(*) AS row_count, count(*) FILTER (treasurer_verified = 'N') AS unverified_count,
    sum(tax) AS total_tax, sum(acres_clean) AS total_acres, total_tax / total_acres AS tax_per_acre,
    median(tax / acres_clean) AS median_tax_per_acre,
    first(major_category ORDER BY peers DESC, major_category) AS top_category
FROM (SELECT *, count(*) OVER (PARTITION BY tractce, major_category) AS peers FROM measurable_parcels)
GROUP BY tractce
