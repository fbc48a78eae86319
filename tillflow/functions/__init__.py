"""Column functions for monetary amounts and timestamps, built from native Spark expressions."""
