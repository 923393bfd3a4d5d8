"""Structured Streaming jobs. Each checkpoints its progress and can be stopped at any time."""
