"""Product ranking, pricing, affinity and demand analytics."""
