"""Data quality checks for the raw file, the two sources and the star schema."""
