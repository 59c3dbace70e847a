"""Column -> Column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation and need no Python worker."""
