"""Column expressions and small per-batch helpers; nothing here triggers a Spark job."""
