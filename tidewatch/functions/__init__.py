"""Column expressions (native Spark, no Python UDFs) used by the operators."""
