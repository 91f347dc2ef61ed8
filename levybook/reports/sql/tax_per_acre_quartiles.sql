-- uses: taxed_rows
SELECT situs_zip, property_use_code_major, count(*) AS row_count, min(tax_per_acre) AS lowest,
    quantile_cont(tax_per_acre, 0.25) AS q1, median(tax_per_acre) AS median,
    quantile_cont(tax_per_acre, 0.75) AS q3, max(tax_per_acre) AS highest
FROM taxed_rows
GROUP BY ALL
