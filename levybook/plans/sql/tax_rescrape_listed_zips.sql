-- uses: scraped_roll, stored_scrape
SELECT * FROM stored_scrape WHERE coalesce(results, '') NOT IN ('N/A', 'None')
UNION ALL
SELECT * EXCLUDE (row_id) FROM scraped_roll WHERE situs_zip = 'N/A' OR situs_zip IS NULL
