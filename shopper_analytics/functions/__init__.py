"""Column expressions: code lists, day parsing, strict number parsing and text layouts."""
