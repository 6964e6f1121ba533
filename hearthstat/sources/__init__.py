"""I/O for URLs, JSON documents and Parquet tables."""
