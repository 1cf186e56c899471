"""Column expressions for cleaning and parsing text. All of them run inside the JVM."""
