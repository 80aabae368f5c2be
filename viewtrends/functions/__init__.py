"""Column expressions: each function takes and returns a ``Column``."""
