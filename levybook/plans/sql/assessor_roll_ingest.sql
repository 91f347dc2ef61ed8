-- uses: standardized_roll
SELECT * FROM standardized_roll WHERE property_use_code IS NOT NULL
