-- uses: tax_backfill, treasurer_sums, treasurer_discrepancy_report
SELECT b.*, s.* EXCLUDE (parcel_key), diff_percentage, 'N' AS treasurer_verified, rescraped_treasurer_tax
FROM tax_backfill b
JOIN (SELECT DISTINCT parcel_no, tax_2023, diff_percentage, rescraped_treasurer_tax FROM treasurer_discrepancy_report)
    USING (parcel_no, tax_2023)
JOIN treasurer_sums s ON parcel_key = b.parcel_no
