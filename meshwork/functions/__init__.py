"""Column expressions for the text formats (parsing, validation, number printing)."""
