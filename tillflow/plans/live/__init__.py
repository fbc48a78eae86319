"""Live revenue from the topic."""
