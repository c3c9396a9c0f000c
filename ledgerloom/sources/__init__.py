"""Data sources and sinks: Parquet tables, the catalog, CSV files and databases."""
