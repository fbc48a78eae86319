"""Alerts on stock, sales and platforms."""
