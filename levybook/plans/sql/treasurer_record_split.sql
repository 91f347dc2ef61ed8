WITH lines AS (SELECT line_id, regexp_replace(line_text, '[\r\n]', '', 'g') AS line FROM treasurer_extract),
starts AS (SELECT line_id, line, unnest(range(0, length(line), 550)) AS start FROM lines)
SELECT line_id, (start // 550 + 1)::INTEGER AS record_no, substr(line, start + 1, 550) AS record FROM starts
