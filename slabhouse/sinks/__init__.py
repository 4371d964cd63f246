"""Output sinks: Parquet tables and the CSV price history."""
