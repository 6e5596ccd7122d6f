"""Column expressions that parse exported text. All run in the JVM and none fails on malformed input."""
