"""Batch revenue tables and reports."""
