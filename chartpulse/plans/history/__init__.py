"""Maintenance of the history table, which stores every snapshot of a video on a chart."""
