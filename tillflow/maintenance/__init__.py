"""Idempotent batch jobs that load, repair and compact tables."""
