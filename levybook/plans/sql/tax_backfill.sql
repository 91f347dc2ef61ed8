-- uses: tax_consolidate, latest_fetches
WITH valid AS (SELECT * FROM tax_consolidate WHERE is_amount(tax_2023))
SELECT * FROM valid
UNION ALL
SELECT c.* REPLACE (amount AS tax_2023, number(amount) / nullif(acres_clean, 0) AS tax_per_acre)
FROM tax_consolidate c LEFT JOIN latest_fetches f ON f.parcel_no = c.parcel_no AND crawl_round = 2
WHERE c.parcel_no IS NOT NULL AND NOT EXISTS (SELECT * FROM valid WHERE valid.parcel_no = c.parcel_no)
