"""Customer, visit and attribution analytics."""
