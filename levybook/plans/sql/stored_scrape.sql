-- The earlier crawl as it reads back from its CSV folder.
SELECT * REPLACE (number(acres_clean) AS acres_clean) FROM (SELECT nullif(COLUMNS(*), '') FROM scraped_taxes)
