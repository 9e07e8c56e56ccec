"""Sources and sinks: input tables, CSV and GeoJSON files, and the Parquet table store."""
