"""Video analytics derived from chart rankings."""
