"""Skew-resistant DataFrame operators that never send all rows of a hot key to a single task."""
