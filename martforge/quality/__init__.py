"""Data quality checks for source rows and mart metrics."""
