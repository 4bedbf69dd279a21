"""Sources and sinks: CSV, Parquet layers, the catalog and JDBC databases."""
