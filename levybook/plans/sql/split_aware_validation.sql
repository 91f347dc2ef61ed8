-- uses: record_fields
WITH bills AS (
    SELECT translate(parcel_no, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS piece,
        coalesce(sum(CASE WHEN is_levy THEN amount WHEN is_aid THEN -amount END), 0)::DECIMAL(18,4) AS treasurer_tax
    FROM record_fields
    WHERE rec_type IN ('2M', '2S')
    GROUP BY piece
    HAVING bool_or(rec_type = '2M')
)
SELECT parcel_no, tax_2023, treasurer_tax,
    CASE WHEN treasurer_tax IS NULL THEN 'U'
        WHEN 10 * abs(treasurer_tax - tax_2023::DECIMAL(32,12)) > tax_2023::DECIMAL(32,12) THEN 'N'
        ELSE 'Y' END AS treasurer_verified
FROM scraped_taxes
LEFT JOIN bills ON piece = translate(parcel_no, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE is_amount(tax_2023)
