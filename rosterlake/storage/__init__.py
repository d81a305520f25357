"""Data lake layout, raw object storage, scratch space and Parquet tables with atomic commits."""
