"""Sources and sinks: Parquet snapshots, change logs, text exports and JDBC."""
