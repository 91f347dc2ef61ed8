-- uses: fetches
WITH pages AS (
    SELECT fetch_id, parcel_no,
        regexp_extract_all(html, '<tr><td>([^<]*)</td><td>([^<]*)</td></tr>', 1) AS labels,
        regexp_extract_all(html, '<tr><td>([^<]*)</td><td>([^<]*)</td></tr>', 2) AS cells
    FROM fetches
),
lines AS (
    SELECT fetch_id, generate_subscripts(labels, 1)::INTEGER AS line_no, parcel_no, unnest(labels) AS label,
        regexp_replace(unnest(cells), '&#36;|[$, ]', '', 'g') AS cell
    FROM pages
)
SELECT * EXCLUDE (cell),
    if(regexp_full_match(cell, '-?[0-9]{1,16}(\.[0-9]{1,2})?'), cell, NULL)::DECIMAL(18,2) AS amount
FROM lines
