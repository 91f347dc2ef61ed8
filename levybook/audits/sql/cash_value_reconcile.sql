-- uses: current_parcels, record_fields
WITH bills AS (
    SELECT parcel_no,
        max(whole_number(slice)) FILTER (field_name = 'primary_land_full_cash_value') AS bill_land,
        max(whole_number(slice)) FILTER (field_name = 'primary_improve_full_cash_value') AS bill_improvement
    FROM record_fields
    WHERE rec_type = '2M'
    GROUP BY parcel_no, line_id, record_no
    QUALIFY row_number() OVER (PARTITION BY parcel_no ORDER BY line_id DESC, record_no DESC) = 1
)
SELECT parcel_no, whole_number(land_full_cash_value) AS roll_land,
    whole_number(imp_full_cash_value) AS roll_improvement, bill_land, bill_improvement,
    bill_land - roll_land AS land_gap, bill_improvement - roll_improvement AS improvement_gap
FROM current_parcels JOIN bills USING (parcel_no)
WHERE land_gap != 0 OR improvement_gap != 0
