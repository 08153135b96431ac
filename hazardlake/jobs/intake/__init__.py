"""Ingestion and validation jobs for the landing zone."""
