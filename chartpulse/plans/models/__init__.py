"""Models trained on the history table."""
