-- uses: taxed_rows
WITH lined_up AS (
    SELECT acres AS own, tax_per_acre,
        sum(acres) OVER (ORDER BY tax_per_acre DESC ROWS UNBOUNDED PRECEDING) - acres AS ahead,
        sum(acres) OVER () AS all_acres, sum(tax) OVER () AS all_tax
    FROM taxed_rows
)
SELECT land_percent::INTEGER AS land_percent, max(all_acres) * land_percent / 100 AS acres,
    sum(tax_per_acre * least(greatest(all_acres * land_percent / 100 - ahead, 0), own)) AS tax,
    tax / nullif(max(all_tax), 0) AS tax_share
FROM (SELECT *, unnest(generate_series(1, 100)) AS land_percent FROM lined_up)
GROUP BY land_percent
