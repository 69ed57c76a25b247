"""Sources and sinks: CSV and Parquet files, catalog databases and tables."""
