"""Column expressions for parsing the county's dirty text data. Malformed values return null instead of raising."""
