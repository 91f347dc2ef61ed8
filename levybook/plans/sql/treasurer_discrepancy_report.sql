-- uses: tax_backfill, treasurer_sums, latest_fetches
WITH compared AS (
    SELECT b.*, treasurer_tax, amount, tax_2023::DECIMAL(32,12) AS first_tax, amount::DECIMAL(32,12) AS new_tax
    FROM tax_backfill b
    JOIN treasurer_sums ON parcel_key = b.parcel_no
    LEFT JOIN latest_fetches f ON f.parcel_no = b.parcel_no AND crawl_round = 3
)
SELECT parcel_no, situs_zip, tax_2023, treasurer_tax,
    100 * abs(treasurer_tax - first_tax)::DOUBLE / first_tax AS diff_percentage,
    amount AS rescraped_treasurer_tax,
    100 * abs(treasurer_tax - new_tax)::DOUBLE / nullif(new_tax, 0) AS new_diff_percentage,
    CASE WHEN new_tax IS NULL THEN 'no_amount' WHEN new_tax = 0 THEN 'zero'
        WHEN 10 * abs(treasurer_tax - new_tax) > new_tax THEN 'still_off' ELSE 'settled' END AS outcome
FROM compared
WHERE first_tax > 0 AND 10 * abs(treasurer_tax - first_tax) > first_tax
