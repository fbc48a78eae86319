"""Data sources and sinks: the event topic, the event history and the lake tables."""
