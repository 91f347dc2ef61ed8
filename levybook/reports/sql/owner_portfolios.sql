-- uses: current_parcels, parcel_taxes
SELECT tidied(owners_name) AS owner, count(*) AS parcel_count, count(DISTINCT situs_zip) AS zip_count,
    count(tax) AS taxed_count, coalesce(sum(acres_clean) FILTER (acres_clean > 0), 0) AS total_acres,
    coalesce(sum(tax), 0) AS total_tax, rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM current_parcels LEFT JOIN parcel_taxes USING (parcel_no)
WHERE owner IS NOT NULL
GROUP BY owner
HAVING count(*) >= 2
