"""Read-only reports. Each takes DataFrames, so it runs on a warehouse's layers or on rows derived on the fly."""
