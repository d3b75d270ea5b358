"""Column expressions. Every function returns a ``Column`` built from Spark built-ins."""
