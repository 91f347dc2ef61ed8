-- uses: assessor_roll_ingest, record_fields
WITH counts AS (
    FROM (SELECT parcel_no, count(*) AS roll_rows FROM assessor_roll_ingest GROUP BY ALL)
    FULL JOIN (
        SELECT parcel_no, count(*) AS treasurer_rows FROM record_fields WHERE rec_type = '2M' AND field_no = 1
        GROUP BY ALL) USING (parcel_no)
    FULL JOIN (SELECT parcel_no, count(*) AS scraped_rows FROM scraped_taxes GROUP BY ALL) USING (parcel_no)
    FULL JOIN (SELECT apn AS parcel_no, count(*) AS layer_rows FROM parcel_layer GROUP BY ALL) USING (parcel_no)
    FULL JOIN (SELECT apn AS parcel_no, count(*) AS tract_rows FROM census_tracts GROUP BY ALL) USING (parcel_no)
)
SELECT parcel_no, coalesce(COLUMNS('_rows$'), 0),
    roll_rows + treasurer_rows + scraped_rows + layer_rows + tract_rows IS NOT NULL AS in_all
FROM counts
WHERE parcel_no IS NOT NULL
