"""Data sources: Parquet folders, JSON Lines exports, paginated item stores and saved report pages."""
