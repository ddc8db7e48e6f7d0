"""Data I/O: declared schemas, table sinks, file listings and append-only logs."""
