-- uses: parcel_tax_categorize
SELECT *, tax_2023::DOUBLE AS tax FROM parcel_tax_categorize WHERE tax_2023 IS NOT NULL AND acres_clean > 0
