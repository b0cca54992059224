"""Column expressions: they take columns and return a column, and run inside the JVM."""
