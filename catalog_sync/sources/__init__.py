"""Sources (Parquet and JDBC scans) and sinks (full refresh, append)."""
