"""Column expressions: JSON codec, validation, line ids, calendar, name forms."""
