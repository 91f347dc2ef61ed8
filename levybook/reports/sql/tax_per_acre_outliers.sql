-- uses: taxed_rows
SELECT parcel_no, situs_zip, property_use_code_major, tax_per_acre,
    quantile_cont(tax_per_acre, 0.25) OVER (PARTITION BY property_use_code_major) AS q1,
    quantile_cont(tax_per_acre, 0.75) OVER (PARTITION BY property_use_code_major) AS q3,
    CASE WHEN q1 - 1.5 * (q3 - q1) - tax_per_acre > 0.001 THEN 'low'
        WHEN tax_per_acre - (q3 + 1.5 * (q3 - q1)) > 0.001 THEN 'high' END AS side
FROM taxed_rows
QUALIFY side IS NOT NULL
