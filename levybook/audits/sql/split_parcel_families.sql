-- uses: standardized_roll
WITH parcels AS (
    SELECT upper(parcel_no) AS id, property_use_code, acres_clean FROM standardized_roll
    WHERE regexp_full_match(parcel_no, '[0-9]{8}[A-Za-z]?')
    QUALIFY row_number() OVER (PARTITION BY upper(parcel_no) ORDER BY row_id DESC) = 1
),
families AS (
    SELECT left(id, 8) AS base_no, count(*) AS piece_count, string_agg(id[9], '' ORDER BY id) AS letters,
        sum(acres_clean) AS piece_acres
    FROM parcels WHERE length(id) = 9 GROUP BY ALL
)
SELECT families.*,
    CASE WHEN id IS NULL THEN 'missing' WHEN property_use_code IS NULL THEN 'retired' ELSE 'active' END
        AS parent_state,
    acres_clean AS parent_acres
FROM families LEFT JOIN parcels ON id = base_no
