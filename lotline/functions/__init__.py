"""Column expressions that parse and normalize raw values. All run in the JVM and never raise on malformed input."""
