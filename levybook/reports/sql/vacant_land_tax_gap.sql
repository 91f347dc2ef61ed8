-- uses: taxed_rows, code_categories
WITH land AS (
    SELECT *, major IN ('Vacant', 'Parking') AS idle
    FROM taxed_rows JOIN code_categories ON code = whole_number(property_use_code)
    WHERE major NOT IN ('Government', 'Agricultural')
)
SELECT situs_zip, count(*) FILTER (idle) AS idle_rows, sum(acres) FILTER (idle) AS idle_acres,
    sum(tax) FILTER (idle) AS idle_tax,
    sum(tax) FILTER (NOT idle) / sum(acres) FILTER (NOT idle) AS built_tax_per_acre,
    idle_acres * built_tax_per_acre AS potential_tax, potential_tax - idle_tax AS tax_gap
FROM land
GROUP BY situs_zip
HAVING idle_rows > 0
