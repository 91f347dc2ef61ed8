-- uses: treasurer_record_split, record_fields
WITH halves AS (
    SELECT line_id, record_no,
        field_name IN ('state_tax', 'county_tax', 'jr_college_tax', 'school_tax', 'city_tax', 'tot_primary_half_tax'),
        count(*) = count(amount) AND abs(sum(if(is_levy, amount, -2 * amount))) > 0.01 AS is_off
    FROM record_fields
    WHERE rec_type = '2M' AND (is_levy OR field_name IN ('tot_primary_half_tax', 'tot_sec_half_tax'))
    GROUP BY ALL
),
records AS (
    SELECT DISTINCT line_id, record_no, parcel_no, rec_type, substr(record, 10, 2) AS seq, rtrim(record, ' ') AS text
    FROM record_fields JOIN treasurer_record_split USING (line_id, record_no) WHERE field_no = 1
),
checked AS (
    SELECT parcel_no, line_id,
        row_number() OVER (PARTITION BY text ORDER BY line_id, record_no) > 1 AS resent,
        count(DISTINCT text) OVER (PARTITION BY parcel_no, rec_type, seq) > 1 AS conflict,
        rec_type = '2S' AND NOT bool_or(rec_type = '2M') OVER (PARTITION BY parcel_no) AS no_main,
        (line_id, record_no) IN (SELECT (line_id, record_no) FROM halves WHERE is_off) AS half_total
    FROM records
)
SELECT parcel_no, fault, count(*) AS record_count, min(line_id) AS first_line_id
FROM checked UNPIVOT (found FOR fault IN (resent, conflict, no_main, half_total))
WHERE found
GROUP BY ALL
