"""Sources and sinks: Parquet datasets, landing folders, CSV, XML and relational databases."""
