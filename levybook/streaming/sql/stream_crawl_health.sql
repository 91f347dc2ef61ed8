-- uses: fetches
SELECT crawl_round, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetch_count,
    count(amount) AS ok_count, count(*) FILTER (amount IS NULL AND http_status IS NULL) AS no_answer_count,
    count(*) FILTER (amount IS NULL AND http_status != 200) AS http_error_count,
    count(*) FILTER (amount IS NULL AND http_status = 200) AS no_amount_count,
    (fetch_count - ok_count) / fetch_count AS failure_rate
FROM fetches
GROUP BY crawl_round, hour_start
