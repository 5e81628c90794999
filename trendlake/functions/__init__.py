"""Column-level expressions: pure functions from Columns to Columns, all JVM-side."""
