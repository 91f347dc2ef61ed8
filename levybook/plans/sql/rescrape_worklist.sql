SELECT parcel_no, min(situs_zip) AS situs_zip, count(*) AS row_count, count(*) - count(tax_2023) AS null_count,
    min(tax_2023) AS failure_text
FROM scraped_taxes
WHERE parcel_no IS NOT NULL
GROUP BY parcel_no
HAVING NOT bool_or(is_amount(tax_2023))
