"""Data sources and sinks: file systems, CSV, published Parquet tables and JDBC databases."""
