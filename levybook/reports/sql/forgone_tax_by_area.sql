-- uses: record_fields
WITH terms AS (
    SELECT *, coalesce(amount, whole_number(slice))::DECIMAL(18,4) AS value, CASE
        WHEN field_name IN ('primary_land_assessed_value', 'primary_improve_assessed_value') THEN 'a'
        WHEN field_name IN ('sec_land_assessed_value', 'sec_improve_assessed_value') THEN 'b'
        WHEN field_name = 'primary_net_assessed_value' THEN 'c'
        WHEN field_name = 'sec_net_assessed_value' THEN 'd'
        WHEN field_name IN ('state_rate', 'county_rate', 'jr_college_rate', 'school_rate', 'city_rate') THEN 'p'
        WHEN suffix(field_name, '_rate') AND field_name != 'area_code_tax_rate' THEN 's' END AS term
    FROM record_fields WHERE rec_type = '2M'
    QUALIFY rank() OVER (PARTITION BY parcel_no ORDER BY line_id DESC, record_no DESC) = 1
),
bills AS (
    SELECT parcel_no, area_code, bool_or(term IS NOT NULL AND value IS NULL) AS skipped,
        bool_or(field_name = 'assr_exempt_code' AND slice != ' ') AS exempt,
        sum(value) FILTER (term = 'a') AS a, sum(value) FILTER (term = 'b') AS b, sum(value) FILTER (term = 'c') AS c,
        sum(value) FILTER (term = 'd') AS d, sum(value) FILTER (term = 'p') * 0.01 AS p,
        sum(value) FILTER (term = 's') * 0.01 AS s
    FROM terms GROUP BY parcel_no, area_code
),
costs AS (
    SELECT area_code, skipped, b * (p + s) AS full_tax, (b - a) * p AS limit_cost,
        if(exempt, full_tax - limit_cost - c * p - d * s, 0) AS exempt_cost,
        if(exempt, 0, full_tax - limit_cost - c * p - d * s) AS relief_cost, c * p + d * s AS levied_tax
    FROM bills
)
SELECT area_code, count(*) AS bill_count, count(*) FILTER (skipped) AS skipped_count,
    sum(if(skipped, 0, COLUMNS('_(tax|cost)$')))::DECIMAL(38,6)
FROM costs GROUP BY area_code
