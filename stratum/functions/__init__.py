"""Reusable Column expressions; all are built-in Spark expressions (JVM side, codegen)."""
