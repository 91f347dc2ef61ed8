-- uses: treasurer_tax_validation, assessor_roll_ingest, parcel_layer_ingest, code_categories
WITH judged AS (
    SELECT any_value(tax_2023)::DOUBLE AS tax,
        count(*) FILTER (row_id IS NOT NULL AND zip IS NOT NULL AND major NOT IN ('Government', 'Agricultural')) AS n,
        CASE WHEN count(row_id) = 0 THEN 'not_on_roll' WHEN count(zip) = 0 THEN 'bad_zip'
            WHEN n = 1 THEN 'kept' WHEN n > 1 THEN 'multiplied'
            WHEN count(major) > 0 THEN 'non_productive' ELSE 'no_category' END AS outcome
    FROM (SELECT *, row_number() OVER () AS id FROM treasurer_tax_validation) v
    LEFT JOIN assessor_roll_ingest r ON r.parcel_no = v.parcel_no
    LEFT JOIN parcel_layer_ingest l ON l.parcel_no = v.parcel_no
    LEFT JOIN zip_codes ON nullif(trim(zip, ' '), '') = trim(v.situs_zip, ' ')
    LEFT JOIN code_categories ON code = if(puc IS NULL, whole_number(v.property_use_code), whole_number(puc))
    GROUP BY id
)
SELECT outcome, count(*) AS row_count, sum(n)::BIGINT AS output_rows, sum(coalesce(tax, 0)) AS total_tax
FROM judged
GROUP BY outcome
