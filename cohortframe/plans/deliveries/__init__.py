"""Ingestion of the TSV files delivered by labs."""
