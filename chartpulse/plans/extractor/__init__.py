"""Extractor jobs: convert chart responses to published messages and monitor extraction quality."""
