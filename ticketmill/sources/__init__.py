"""Data sources for the tracker's tables: Parquet files, the tracker database or a text dump."""
