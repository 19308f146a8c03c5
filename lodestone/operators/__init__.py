"""DataFrame operators. Each takes and returns DataFrames and is built from Spark expressions."""
