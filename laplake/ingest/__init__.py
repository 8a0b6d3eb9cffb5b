"""Ingestion jobs that populate a lake folder and keep it up to date."""
