-- uses: record_fields
SELECT l.rec_type, l.field_name, count(line_id) AS record_count, count(amount) AS value_count,
    sum(amount)::DECIMAL(28,4) AS total
FROM record_layouts l LEFT JOIN record_fields f ON f.rec_type = l.rec_type AND f.field_name = l.field_name
WHERE l.decimals IS NOT NULL
GROUP BY ALL
