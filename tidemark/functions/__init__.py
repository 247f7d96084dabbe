"""Column expressions: JSON-line parsing, strict integer casts and text helpers."""
