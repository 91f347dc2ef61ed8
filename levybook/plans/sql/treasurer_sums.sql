-- Each levy and aid field summed per parcel key, with the totals.
-- uses: record_fields
WITH sums AS (
    PIVOT (SELECT parcel_key, field_name, amount FROM record_fields WHERE rec_type IN ('2M', '2S'))
    ON field_name IN ('state_tax', 'county_tax', 'jr_college_tax', 'school_tax', 'city_tax', 'flood_tax',
        'cawcd_tax', 'bond_tax', 'other_tax', 'fire_dist_tax', 'library_tax', 'health_tax', 'elem_sec_tax',
        'hs_sec_tax', 'spec_dist_tax', 'elem_state_aid_amt', 'hs_state_aid_amt', 'addnl_elem_state_aid_amt',
        'addnl_hs_state_aid_amt', 'spec_dist_state_aid')
    USING sum(amount)
    GROUP BY parcel_key
)
SELECT parcel_key, COLUMNS('_tax$')::DECIMAL(18,2), COLUMNS('_aid_amt$')::DECIMAL(18,4),
    spec_dist_state_aid::DECIMAL(18,2) AS spec_dist_state_aid,
    (state_tax + county_tax + jr_college_tax + school_tax + city_tax + flood_tax + cawcd_tax + bond_tax
        + other_tax + fire_dist_tax + library_tax + health_tax + elem_sec_tax + hs_sec_tax + spec_dist_tax
    )::DECIMAL(18,2) AS tax_additions,
    (elem_state_aid_amt + hs_state_aid_amt + addnl_elem_state_aid_amt + addnl_hs_state_aid_amt
        + spec_dist_state_aid)::DECIMAL(18,4) AS tax_subtractions,
    (tax_additions - tax_subtractions)::DECIMAL(18,4) AS treasurer_tax
FROM sums
