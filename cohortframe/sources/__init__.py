"""Readers and writers for Parquet tables, dataset folders and a run's output folder."""
