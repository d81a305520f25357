"""Writers for Parquet datasets and JSON array files."""
