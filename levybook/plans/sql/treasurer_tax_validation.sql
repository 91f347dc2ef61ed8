-- uses: tax_backfill, treasurer_sums, treasurer_discrepancy_report
WITH refetched AS (SELECT DISTINCT parcel_no, rescraped_treasurer_tax FROM treasurer_discrepancy_report),
joined AS (
    SELECT b.* REPLACE (coalesce(rescraped_treasurer_tax, tax_2023) AS tax_2023), s.* EXCLUDE (parcel_key)
    FROM tax_backfill b
    LEFT JOIN treasurer_sums s ON parcel_key = b.parcel_no
    LEFT JOIN refetched r ON r.parcel_no = b.parcel_no
)
SELECT * EXCLUDE (tax), if(tax > 0 AND 10 * abs(treasurer_tax - tax) > tax, 'N', 'Y') AS treasurer_verified
FROM (SELECT *, tax_2023::DECIMAL(32,12) AS tax FROM joined)
