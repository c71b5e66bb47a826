"""Data sources and sinks: Parquet extracts, CSV files, the warehouse and its logs."""
