"""Data sources: the landing folder, its archive, and the typed Parquet tables."""
