"""Column expressions for data cleaning. All run in the JVM and return null instead of raising errors."""
