"""Column expressions: text, time and record parsing, all JVM-side."""
