"""Data I/O: schema definitions, Parquet and CSV inputs, table storage and exports."""
