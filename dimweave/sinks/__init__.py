"""Output sinks for jobs: committed Parquet tables, the dimension store and the console."""
