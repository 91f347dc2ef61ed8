-- uses: stored_scrape
SELECT * EXCLUDE (results), number(tax_2023) / nullif(acres_clean, 0) AS tax_per_acre FROM stored_scrape
