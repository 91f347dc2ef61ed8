WITH raw AS (SELECT row_id, shard, nullif(COLUMNS(* EXCLUDE (row_id, shard)), '') FROM assessor_roll),
faults AS (
    SELECT row_id, shard, unnest(if(number(record_type) IS DISTINCT FROM 100, ['record_type'], [
        if(property_use_code IS NULL, 'no_use_code', NULL),
        if(NOT regexp_full_match(property_use_code, '[0-9]+'), 'bad_use_code', NULL),
        if(book IS NULL OR "map" IS NULL OR item IS NULL, 'no_parcel_no', NULL),
        if(length(book) > 3 OR length("map") > 2 OR length(property_use_code) > 4, 'truncated', NULL),
        if(number(acres) > 0, NULL, 'bad_acres')])) AS reason
    FROM raw
)
SELECT row_id, reason, shard, reason IN ('record_type', 'no_use_code') AS dropped
FROM faults
WHERE reason IS NOT NULL
