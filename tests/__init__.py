"""Tests for the tillflow library."""
