"""Validation and indexing of the dataset's files."""
