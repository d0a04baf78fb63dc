"""Record schemas for input data, messages and stored tables."""
