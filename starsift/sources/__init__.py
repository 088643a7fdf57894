"""Data sources and sinks: explicit schemas, CSV input files and versioned Parquet tables."""
