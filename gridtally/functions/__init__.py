"""Column expressions for the formats and units used in accounting data."""
