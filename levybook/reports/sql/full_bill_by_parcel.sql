-- uses: treasurer_record_split, record_fields
WITH firsts AS (SELECT DISTINCT ON (rtrim(record, ' ')) line_id, record_no FROM treasurer_record_split)
SELECT parcel_no, count(*) FILTER (field_no = 1) AS record_count,
    coalesce(sum(amount) FILTER (is_levy AND rec_type = '2M'), 0)::DECIMAL(18,2) AS main_tax,
    coalesce(sum(amount) FILTER (is_levy AND rec_type = '2S'), 0)::DECIMAL(18,2) AS district_tax,
    coalesce(sum(amount) FILTER (is_levy AND rec_type = '2P'), 0)::DECIMAL(18,2) AS personal_tax,
    coalesce(sum(amount) FILTER (is_aid), 0)::DECIMAL(18,4) AS state_aid,
    (main_tax + district_tax + personal_tax - state_aid)::DECIMAL(18,4) AS net_tax
FROM record_fields JOIN firsts USING (line_id, record_no)
GROUP BY parcel_no
