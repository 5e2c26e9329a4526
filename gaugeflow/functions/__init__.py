"""Column expressions for timestamps, numbers and JSON text. All of them run inside the JVM."""
