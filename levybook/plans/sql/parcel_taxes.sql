SELECT parcel_no, max(number(tax_2023)) FILTER (is_amount(tax_2023)) AS tax
FROM scraped_taxes
WHERE parcel_no IS NOT NULL
GROUP BY parcel_no
