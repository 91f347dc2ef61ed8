-- uses: fetches
WITH changes AS (
    SELECT parcel_no, fetched_at, fetch_id, amount::DOUBLE AS shown,
        shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS changed
    FROM fetches WHERE parcel_no IS NOT NULL AND amount IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY parcel_no ORDER BY fetched_at, fetch_id) AS run
    FROM changes
)
SELECT parcel_no, run::INTEGER AS version_no, shown AS amount, count(*) AS fetch_count,
    min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (PARTITION BY parcel_no ORDER BY run) AS valid_to
FROM numbered
GROUP BY parcel_no, run, shown
