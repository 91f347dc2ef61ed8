-- uses: parcel_taxes, fetches
WITH last_good AS (
    SELECT * FROM fetches
    WHERE parcel_no IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcel_no ORDER BY crawl_round DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT parcel_no, coalesce(amount::DOUBLE, s.tax) AS tax, crawl_round, fetch_id,
    CASE WHEN s.parcel_no IS NULL THEN 'inserted'
        WHEN amount IS NULL OR amount::DOUBLE = s.tax THEN 'unchanged'
        ELSE 'updated' END AS action
FROM parcel_taxes s FULL JOIN last_good USING (parcel_no)
