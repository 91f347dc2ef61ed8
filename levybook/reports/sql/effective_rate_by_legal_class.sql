-- uses: current_parcels, parcel_taxes
WITH parcels AS (
    SELECT land_1st || '.' || land_ratio_1st AS legal_class, tax,
        number(land_full_cash_value) + number(imp_full_cash_value) AS worth
    FROM current_parcels JOIN parcel_taxes USING (parcel_no)
)
SELECT legal_class, count(*) AS parcel_count, sum(tax) AS total_tax, sum(worth) AS total_value,
    total_tax / total_value AS effective_rate, median(tax / worth) AS median_rate
FROM parcels
WHERE tax IS NOT NULL AND worth > 0
GROUP BY legal_class
