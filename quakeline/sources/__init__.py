"""Readers and writers: feed responses, Parquet layers, object stores, JDBC, catalog tables."""
