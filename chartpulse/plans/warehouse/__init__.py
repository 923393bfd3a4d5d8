"""Star schema loads, updates and constraint enforcement."""
