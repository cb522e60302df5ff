"""Spark jobs that ingest, load, audit and report on vaccination dose records."""
