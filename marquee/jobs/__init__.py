"""Batch jobs that ingest input files and publish tables."""
