-- uses: fetches
SELECT parcel_no, crawl_round, amount FROM fetches
QUALIFY row_number() OVER (PARTITION BY parcel_no, crawl_round ORDER BY fetched_at DESC, fetch_id DESC) = 1
