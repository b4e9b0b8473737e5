"""Sources and sinks: Parquet tables, JDBC scans, pasted exports, keyed
fetches, versioned full-refresh sinks and delimited exports."""
