"""Readers and writers for CSV deliveries, the Parquet zones and their catalog tables."""
