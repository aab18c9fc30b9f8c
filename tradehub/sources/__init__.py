"""Readers at the edge of the jobs: Parquet tables, CSV text, raw documents."""
