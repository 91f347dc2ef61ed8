-- Each fetch of the log once, with its page amount.
SELECT DISTINCT *,
    nullif(regexp_replace(regexp_extract(html, '\$[0-9]+(,[0-9]+)*\.[0-9]+'), '[$,]', '', 'g'), '') AS amount
FROM bill_pages
