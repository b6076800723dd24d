"""Readers and writers: Parquet tables, text transports, versioned table store."""
