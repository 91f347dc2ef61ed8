SELECT nullif(apn, '') AS parcel_no, nullif(puc, '') AS puc, nullif(city, '') AS city,
    nullif(zipcode, '') AS zipcode
FROM parcel_layer
