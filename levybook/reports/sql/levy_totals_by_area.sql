-- uses: record_fields
SELECT area_code, field_name, count(*) AS value_count, sum(amount)::DECIMAL(28,4) AS total,
    sum(if(rec_type = '2P', amount, 0))::DECIMAL(28,4) AS personal_total
FROM record_fields
WHERE (is_levy OR is_aid) AND amount IS NOT NULL
GROUP BY ALL
