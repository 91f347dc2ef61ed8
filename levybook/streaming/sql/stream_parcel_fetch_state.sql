-- uses: fetches
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS n
    FROM fetches WHERE parcel_no IS NOT NULL
),
parcels AS (
    SELECT parcel_no, count(*) AS fetch_count, coalesce(max(n) FILTER (amount IS NOT NULL), 0) AS n
    FROM numbered GROUP BY parcel_no
)
SELECT parcel_no, fetch_count, amount, fetched_at AS good_at, fetch_count - n AS failures_since,
    fetch_count > n AS needs_retry
FROM parcels LEFT JOIN numbered USING (parcel_no, n)
