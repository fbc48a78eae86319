"""Decoding, publishing and archiving events."""
