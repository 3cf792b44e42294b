"""Readers and writers for JSON drops and the three Parquet table layouts."""
