"""Column-level building blocks: schemas and built-in Spark expressions only."""
