-- uses: current_parcels, unambiguous_parcel_tracts
WITH parcels AS (
    SELECT parcel_no, book, "map", tractce AS sure_tract
    FROM current_parcels LEFT JOIN unambiguous_parcel_tracts USING (parcel_no)
),
ballots AS (
    SELECT book, "map", sure_tract AS tractce, count(*) AS n FROM parcels WHERE sure_tract IS NOT NULL GROUP BY ALL
),
listed AS (SELECT DISTINCT apn AS parcel_no, tractce FROM census_tracts WHERE tractce IS NOT NULL),
choices AS (
    SELECT parcel_no, tractce, coalesce(n, 0) AS votes,
        if(count(*) OVER (PARTITION BY parcel_no) = 1, 'repeat', 'border') AS source
    FROM parcels JOIN listed USING (parcel_no) LEFT JOIN ballots USING (book, "map", tractce)
    WHERE sure_tract IS NULL
    UNION ALL
    SELECT parcel_no, tractce, coalesce(n, 0), if(tractce IS NULL, 'none', 'sheet')
    FROM parcels LEFT JOIN ballots USING (book, "map")
    WHERE NOT EXISTS (SELECT * FROM listed WHERE listed.parcel_no = parcels.parcel_no)
)
SELECT * FROM choices QUALIFY row_number() OVER (PARTITION BY parcel_no ORDER BY votes DESC, tractce) = 1
