"""Column functions: each returns a ``Column`` that Spark evaluates in generated code."""
