"""Column expressions used by the operators; all are Spark built-ins."""
