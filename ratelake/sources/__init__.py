"""Data sources and sinks: the quote service, the landing zone and Parquet tables."""
