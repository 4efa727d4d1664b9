"""Sources and sinks: Parquet tables, database tables, message topics and price providers."""
