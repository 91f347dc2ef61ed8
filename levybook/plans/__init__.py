"""Batch jobs that transform the county's raw files into the final table, one module per pipeline step."""
