"""Column expressions for paths, timestamps and raw lines. All are evaluated in the JVM."""
