"""Batch jobs, with one package per pipeline stage from chart responses to the dashboard."""
