"""Column expressions. Each takes column names and is evaluated in the JVM."""
