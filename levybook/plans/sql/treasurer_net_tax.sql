-- uses: treasurer_record_split, treasurer_sums
SELECT parcel_key, count(*) FILTER (substr(record, 12, 2) = '2M') AS main_count,
    count(*) FILTER (substr(record, 12, 2) = '2S') AS district_count,
    tax_additions, tax_subtractions, treasurer_tax
FROM treasurer_sums JOIN treasurer_record_split ON parcel_key = left(record, 8)
GROUP BY ALL
