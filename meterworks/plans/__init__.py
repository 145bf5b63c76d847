"""Batch jobs that ingest, clean, transform and load data, and maintain the loaded tables."""
