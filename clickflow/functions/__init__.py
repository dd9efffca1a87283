"""Column expressions: calendar fields, strict text parsing, messages, statistics."""
