-- uses: treasurer_record_split, record_fields
WITH unreadable AS (
    SELECT line_id, record_no, string_agg(field_name, ',' ORDER BY field_no) AS bad_fields
    FROM record_fields WHERE decimals IS NOT NULL AND amount IS NULL GROUP BY ALL
)
SELECT line_id, record_no, substr(record, 12, 2) AS rec_type, length(record)::INTEGER AS record_length,
    rec_type NOT IN ('2M', '2S', '2P') AS unknown_type, NOT regexp_matches(record, '^[0-9]{8}') AS bad_key,
    bad_fields
FROM treasurer_record_split LEFT JOIN unreadable USING (line_id, record_no)
WHERE record_length < 550 OR unknown_type OR bad_key OR bad_fields IS NOT NULL
