-- uses: rescrape_worklist, latest_fetches
WITH settled AS (
    SELECT w.parcel_no, arg_min(amount, crawl_round) AS tax_2023, min(crawl_round) AS settled_round
    FROM rescrape_worklist w
    LEFT JOIN latest_fetches f ON f.parcel_no = w.parcel_no AND crawl_round > 1 AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, count(crawl_round)::INTEGER AS attempts
FROM settled s
LEFT JOIN latest_fetches f
    ON f.parcel_no = s.parcel_no AND crawl_round > 1 AND (settled_round IS NULL OR crawl_round <= settled_round)
GROUP BY ALL
