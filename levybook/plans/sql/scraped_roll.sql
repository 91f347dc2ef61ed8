-- What a scrape of the whole roll would give.
-- uses: assessor_roll_ingest, latest_fetches
SELECT row_id, r.parcel_no, situs_zip, owners_name, property_use_code_major, property_use_code, acres_clean,
    amount AS tax_2023, coalesce(situs_zip, 'None') AS results
FROM assessor_roll_ingest r LEFT JOIN latest_fetches f ON f.parcel_no = r.parcel_no AND crawl_round = 1
