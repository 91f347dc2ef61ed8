-- uses: record_fields
SELECT area_code, rec_type, count(*) FILTER (field_no = 1) AS record_count,
    coalesce(sum(amount) FILTER (is_levy), 0)::DECIMAL(28,4) AS gross_tax,
    coalesce(sum(amount) FILTER (is_aid), 0)::DECIMAL(28,4) AS state_aid,
    (gross_tax - state_aid)::DECIMAL(28,4) AS net_tax
FROM record_fields
GROUP BY area_code, rec_type
