SELECT DISTINCT apn AS parcel_no, tractce FROM census_tracts
QUALIFY count(*) OVER (PARTITION BY apn) = 1 OR apn IS NULL
