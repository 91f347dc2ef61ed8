-- uses: assessor_roll_ingest
WITH sizes AS (SELECT situs_zip, count(*) AS row_count FROM assessor_roll_ingest GROUP BY ALL),
zips AS (
    SELECT *, (SELECT count(*) FROM scraped_taxes WHERE results = coalesce(z.situs_zip, 'None')) AS scraped_count
    FROM sizes z
)
SELECT *, scraped_count > 0 AS done,
    if(done, NULL, row_number() OVER (PARTITION BY done ORDER BY row_count DESC, situs_zip NULLS LAST))::INTEGER
        AS queue_no
FROM zips
