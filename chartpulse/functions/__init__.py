"""Column expressions that use only Spark built-in functions and work in batch and streaming."""
