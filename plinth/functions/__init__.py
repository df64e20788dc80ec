"""Column-expression builders: every function returns a ``Column`` made of
built-in Spark expressions, so callers keep whole-stage code generation."""
