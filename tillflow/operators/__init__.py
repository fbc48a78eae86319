"""DataFrame-to-DataFrame transformations, independent of topics and stored tables."""
