"""Column expressions: text, JSON and time helpers, all JVM-side."""
