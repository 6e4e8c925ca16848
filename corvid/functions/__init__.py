"""Column expressions and Arrow-batched helpers for work Spark SQL has no built-in for."""
