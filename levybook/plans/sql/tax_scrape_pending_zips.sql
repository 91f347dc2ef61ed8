-- uses: scraped_roll
SELECT * FROM scraped_roll ANTI JOIN scraped_taxes USING (results)
