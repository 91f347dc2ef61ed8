"""Data quality checks for rows the jobs would drop, corrupt or duplicate, and for mismatches between sources."""
