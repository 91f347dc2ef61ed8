-- uses: treasurer_record_split
WITH sliced AS (
    SELECT *, substr(record, 122, 10) AS tax, substr(record, 132, 10) AS half_tax, substr(record, 142, 10) AS aid,
        substr(record, 152, 9) AS eaf, substr(record, 272, 8) AS rate
    FROM treasurer_record_split
    WHERE substr(record, 12, 2) = '2S'
)
SELECT line_id, record_no, record,
    substr(record, 1, 8) AS tax_ext_parcel_book_map_item, substr(record, 9, 1) AS item_split,
    substr(record, 10, 2) AS tax_ext_rec_seq_num, substr(record, 12, 2) AS tax_ext_rec_type,
    substr(record, 14, 6) AS area_code, substr(record, 20, 1) AS assr_exempt_code,
    substr(record, 21, 13) AS filler_1, substr(record, 34, 12) AS assessed_value,
    substr(record, 46, 1) AS assr_value_type, substr(record, 47, 23) AS filler_2,
    substr(record, 70, 12) AS net_assessed_value, substr(record, 82, 40) AS filler_3,
    (whole_number(tax) * 0.01)::DECIMAL(18,2) AS spec_dist_tax,
    (whole_number(half_tax) * 0.01)::DECIMAL(18,2) AS spec_dist_half_tax,
    (whole_number(aid) * 0.01)::DECIMAL(18,2) AS spec_dist_state_aid,
    (whole_number(eaf) * 0.01)::DECIMAL(18,2) AS fund_x_eaf,
    substr(record, 161, 111) AS filler_4,
    (whole_number(rate) * 0.0001)::DECIMAL(18,4) AS spec_dist_tax_rate,
    substr(record, 280, 184) AS filler_5, substr(record, 464, 5) AS res_num,
    substr(record, 469, 2) AS res_reason, substr(record, 471, 2) AS res_disapproval,
    substr(record, 473, 2) AS res_phase_num_old, substr(record, 475, 4) AS res_phase_num,
    substr(record, 479, 4) AS filler_6, substr(record, 483, 60) AS filler_7
FROM sliced
