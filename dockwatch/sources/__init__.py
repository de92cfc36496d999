"""Table sources and sinks: Parquet extracts, file exports, partitioned unloads and save modes."""
