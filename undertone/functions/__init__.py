"""Column expressions composed of Spark built-in functions, for both batch and streaming DataFrames."""
