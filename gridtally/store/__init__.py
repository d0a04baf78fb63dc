"""Keyed Parquet tables persisted between job runs."""
