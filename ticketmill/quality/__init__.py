"""Pre-load data quality checks: export volumes, dropped rows, duplicates and invalid data."""
