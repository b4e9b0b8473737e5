"""Column expressions: JSON decoding of landed documents, record text,
address building and vector arithmetic."""
