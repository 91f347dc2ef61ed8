"""Record linkage jobs for owner names and parcels."""
