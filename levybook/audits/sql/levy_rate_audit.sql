-- uses: record_fields
WITH levies AS (
    SELECT line_id, record_no, field_name[:-5] AS levy, parcel_key, amount::DECIMAL(18,2) AS billed,
        levy || '_rate' AS rate_field,
        if(levy IN ('state', 'county', 'jr_college', 'school', 'city'), 'primary', 'sec') || '_net_assessed_value'
            AS base_field
    FROM record_fields WHERE rec_type = '2M' AND is_levy
),
rates AS (SELECT line_id, record_no, field_name AS rate_field, amount AS rate FROM record_fields),
bases AS (SELECT line_id, record_no, field_name AS base_field, whole_number(slice) AS base FROM record_fields)
SELECT line_id, record_no, levy, parcel_key, billed,
    round(base::DECIMAL(19,0) * rate * 0.01, 2)::DECIMAL(18,2) AS expected, (billed - expected)::DECIMAL(18,2) AS gap
FROM levies JOIN rates USING (line_id, record_no, rate_field) JOIN bases USING (line_id, record_no, base_field)
WHERE abs(gap) > 0.01
