"""Structured Streaming jobs over monthly deliveries landing as Parquet files."""
