"""Sources and sinks: Parquet tables, CSV exports and the raw-table warehouse."""
