"""Rule-driven replication of change-data-capture feeds into dimension tables, on PySpark."""

__version__ = "0.1.0"
