"""Slow, row-by-row reference parsers used to verify the Spark expressions.

They share no code with the library.
"""
