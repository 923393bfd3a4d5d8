"""Audits of the topic's message content and delivery."""
