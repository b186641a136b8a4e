"""Table sources and sinks: declared schemas, scans, JDBC import, feed sink."""
