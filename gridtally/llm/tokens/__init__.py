"""Encode, decode and count tokens with a given vocabulary."""
