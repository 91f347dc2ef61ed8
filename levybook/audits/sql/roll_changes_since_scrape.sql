-- uses: current_parcels
WITH compared AS (
    SELECT parcel_no, row_id, unnest(['owners_name', 'property_use_code', 'acres_clean']) AS field,
        unnest([tidied(s.owners_name) IS DISTINCT FROM tidied(r.owners_name),
            s.property_use_code IS DISTINCT FROM r.property_use_code,
            (number(s.acres_clean) IS NULL) != (r.acres_clean IS NULL)
                OR abs(number(s.acres_clean) - r.acres_clean) > 0.001]) AS differs
    FROM scraped_taxes s JOIN current_parcels r USING (parcel_no)
)
SELECT parcel_no, field, row_id, count(*) FILTER (differs) AS stale_rows, count(*) AS scraped_rows
FROM compared
GROUP BY parcel_no, field, row_id
HAVING stale_rows > 0
