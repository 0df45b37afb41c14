"""Data quality checks. Parquet enforces no constraints, so these jobs measure violations a database would reject."""
