-- uses: fetches, page_bill_lines
WITH totals AS (
    SELECT fetch_id, arg_min_null(amount, line_no) AS total FROM page_bill_lines WHERE label = 'Total tax 2023'
    GROUP BY fetch_id
)
SELECT fetch_id, parcel_no, replace(regexp_extract(html, '<h1>Parcel ([^<]*)</h1>', 1), '-', '') AS shown_parcel,
    parcel_no IS DISTINCT FROM shown_parcel AS wrong_parcel, amount, total,
    total IS NOT NULL AND total IS DISTINCT FROM amount::DECIMAL(38,12) AS wrong_amount
FROM fetches LEFT JOIN totals USING (fetch_id)
WHERE regexp_matches(html, '<h1>Parcel [^<]*</h1>') AND (wrong_parcel OR wrong_amount)
