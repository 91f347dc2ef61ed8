-- uses: fetches
SELECT fetch_id, parcel_no, crawl_round, amount,
    if(amount IS NULL, coalesce(fetch_error, 'no amount'), NULL) AS error
FROM fetches
