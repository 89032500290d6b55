"""Column expressions. None of them runs a job or leaves the JVM."""
