"""Column expressions for timestamps, strings and numbers. All of them run inside the JVM."""
