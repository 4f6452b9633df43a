"""Cab trip analytics on Spark: ingestion, windowed reports, streaming, table maintenance and ML models."""
