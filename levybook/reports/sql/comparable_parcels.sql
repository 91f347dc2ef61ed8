-- uses: current_parcels
WITH parcels AS (
    SELECT parcel_no, neighborhood_code, property_use_code_major, number(acres) AS a,
        number(land_full_cash_value) + number(imp_full_cash_value) AS v
    FROM current_parcels WHERE a > 0 AND v > 0
),
pairs AS (
    SELECT p.parcel_no, q.parcel_no AS comparable_no, abs(q.a - p.a) / p.a + abs(q.v - p.v) / p.v AS distance
    FROM parcels p JOIN parcels q USING (neighborhood_code, property_use_code_major)
    WHERE p.parcel_no != q.parcel_no
)
SELECT parcel_no, (row_number() OVER (PARTITION BY parcel_no ORDER BY distance, comparable_no))::INTEGER AS place,
    comparable_no, distance
FROM pairs
QUALIFY place <= 3
