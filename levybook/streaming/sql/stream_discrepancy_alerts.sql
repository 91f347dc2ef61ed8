-- uses: fetches, treasurer_sums
SELECT fetch_id, parcel_no, fetched_at, amount, treasurer_tax,
    100 * abs(treasurer_tax - shown)::DOUBLE / shown AS diff_percentage
FROM (SELECT *, amount::DECIMAL(32,12) AS shown FROM fetches) JOIN treasurer_sums ON parcel_key = parcel_no
WHERE shown > 0 AND 10 * abs(treasurer_tax - shown) > shown
