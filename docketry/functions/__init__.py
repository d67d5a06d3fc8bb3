"""Column expressions for text, timestamps and loosely typed JSON. All of them run inside the JVM."""
