"""Column expressions: payload decoding, date handling, JSON encoding."""
