"""Column expressions. All use built-in Spark functions, so rows never leave the JVM."""
