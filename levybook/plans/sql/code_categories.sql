-- Every use code that lies in a range, with the label of the first match in each scheme.
SELECT code, arg_min(label, range_id) FILTER (scheme = 'minor') AS minor,
    arg_min(label, range_id) FILTER (scheme = 'major') AS major
FROM (SELECT *, unnest(generate_series(code_lo, code_hi)) AS code FROM use_code_ranges)
GROUP BY code
