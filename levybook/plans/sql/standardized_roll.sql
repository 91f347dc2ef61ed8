-- The roll's parcel records with padded keys, including those without a use code.
WITH raw AS (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, shard, column1)), '') FROM assessor_roll),
padded AS (
    SELECT * REPLACE (
        lpad(book, 3, '0') AS book,
        lpad("map", 2, '0') AS "map",
        if(regexp_full_match(item, '[0-9]{1,2}'), lpad(item, 3, '0'), item) AS item,
        lpad(property_use_code, 4, '0') AS property_use_code,
        left(situs_zip, 5) AS situs_zip)
    FROM raw
    WHERE number(record_type) = 100
)
SELECT *, left(property_use_code, 2) AS property_use_code_major, book || "map" || item AS parcel_no,
    number(acres) / 43560 / 1000 AS acres_clean
FROM padded
