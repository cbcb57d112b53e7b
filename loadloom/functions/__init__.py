"""Column expressions built from native Spark functions, with no shuffles, actions or Python UDFs."""
