-- uses: fetches
SELECT fetch_id, parcel_no, crawl_round, fetched_at, fetched_at::DATE AS fetch_date, http_status, fetch_error, amount,
    is_current, if(is_current, html, NULL) AS html
FROM (
    SELECT *, parcel_no IS NOT NULL
        AND (row_number() OVER back = 1 OR amount IS NOT NULL AND count(amount) OVER back = 1) AS is_current
    FROM fetches WINDOW back AS (PARTITION BY parcel_no, crawl_round ORDER BY fetched_at DESC, fetch_id DESC)
)
