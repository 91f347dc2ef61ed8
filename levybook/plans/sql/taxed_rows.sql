SELECT *, number(tax_2023) AS tax, number(acres_clean) AS acres, tax / acres AS tax_per_acre
FROM scraped_taxes
WHERE is_amount(tax_2023) AND acres > 0
