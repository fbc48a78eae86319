"""Stock levels and shortages."""
