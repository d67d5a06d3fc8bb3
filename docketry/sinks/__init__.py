"""Data sinks: the warehouse, the Spark catalog, CSV files and relational databases."""
