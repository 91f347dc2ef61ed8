-- uses: measurable_parcels
WITH pairs AS (
    SELECT tidied(city) AS city, major_category, count(*) AS row_count, sum(tax) AS total_tax,
        sum(acres_clean) AS total_acres
    FROM measurable_parcels GROUP BY ALL
)
SELECT *, total_acres / sum(total_acres) OVER (PARTITION BY city) AS land_share,
    total_tax / nullif(sum(total_tax) OVER (PARTITION BY city), 0) AS tax_share,
    tax_share / land_share AS productivity
FROM pairs
