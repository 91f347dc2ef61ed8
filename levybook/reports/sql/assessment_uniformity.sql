-- uses: current_parcels
WITH valued AS (
    SELECT market_area_code, number(lpv_amount) AS limited,
        number(land_full_cash_value) + number(imp_full_cash_value) AS worth
    FROM current_parcels
),
ratios AS (
    SELECT *, limited / worth AS ratio, median(limited / worth) OVER (PARTITION BY market_area_code) AS middle
    FROM valued
    WHERE limited > 0 AND worth > 0
)
SELECT market_area_code, count(*) AS parcel_count, max(middle) AS median_ratio,
    100 * avg(abs(ratio - middle)) / max(middle) AS dispersion,
    avg(ratio) / (sum(limited) / sum(worth)) AS price_differential
FROM ratios
GROUP BY market_area_code
