-- uses: taxed_rows
SELECT situs_zip, (row_number() OVER (PARTITION BY situs_zip ORDER BY best DESC, parcel_no))::INTEGER AS place,
    parcel_no, best AS tax_per_acre
FROM (SELECT situs_zip, parcel_no, max(tax_per_acre) AS best FROM taxed_rows GROUP BY ALL)
WHERE parcel_no IS NOT NULL
QUALIFY place <= 10
