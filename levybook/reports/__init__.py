"""Reports on tax yield, levies and land ownership."""
