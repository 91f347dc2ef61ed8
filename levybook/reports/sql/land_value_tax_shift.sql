-- uses: current_parcels, parcel_taxes, code_categories
WITH parcels AS (
    SELECT tax_area_code, major, tax AS billed, number(land_full_cash_value) AS land
    FROM current_parcels
    JOIN parcel_taxes USING (parcel_no)
    JOIN code_categories ON code = whole_number(property_use_code)
    WHERE major NOT IN ('Government', 'Agricultural') AND tax IS NOT NULL AND land > 0
),
shifted AS (
    SELECT *, land * sum(billed) OVER area / sum(land) OVER area AS on_land
    FROM parcels
    WINDOW area AS (PARTITION BY tax_area_code)
)
SELECT major AS major_category, count(*) AS parcel_count, count(*) FILTER (on_land > billed + 0.005) AS paying_more,
    sum(billed) AS tax, sum(on_land) AS land_tax, 100 * (land_tax - tax) / nullif(tax, 0) AS change_percent
FROM shifted
GROUP BY major
