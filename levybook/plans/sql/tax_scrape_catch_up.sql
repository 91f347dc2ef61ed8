-- uses: scraped_roll
SELECT * FROM scraped_roll SEMI JOIN scraped_taxes USING (results) ANTI JOIN scraped_taxes AS stored USING (parcel_no)
WHERE parcel_no IS NOT NULL
