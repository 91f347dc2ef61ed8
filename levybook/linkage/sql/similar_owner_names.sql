-- DuckDB counts edits in bytes, so each non-ASCII letter is first swapped for an unused lower-case one.
-- uses: assessor_roll_ingest
WITH owners AS (
    SELECT DISTINCT nullif(left(trim(owners_zip_code, ' '), 5), '') AS mail_zip, tidied(owners_name) AS owner
    FROM assessor_roll_ingest
),
letters AS (SELECT DISTINCT unnest(regexp_extract_all(owner, '[^\x00-\x7F]')) AS letter FROM owners),
narrowed AS (
    SELECT *, translate(owner, (SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') FROM letters),
        'abcdefghijklmnopqrstuvwxyz') AS narrow
    FROM owners
)
SELECT mail_zip, a.owner AS name_a, b.owner AS name_b, levenshtein(a.narrow, b.narrow)::INTEGER AS edits
FROM narrowed a JOIN narrowed b USING (mail_zip)
WHERE a.owner < b.owner AND abs(length(a.owner) - length(b.owner)) <= 2 AND edits <= 2
