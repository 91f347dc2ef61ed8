-- uses: fetches
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS gap
    FROM fetches WHERE parcel_no IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY parcel_no ORDER BY fetched_at) AS burst
    FROM gaps
)
SELECT parcel_no, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS fetch_count,
    count(*) - count(amount) AS failed_count
FROM numbered
GROUP BY parcel_no, burst
HAVING count(*) >= 2
