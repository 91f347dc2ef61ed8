"""Models that impute missing values in the tax data and describe its structure."""
