"""Structured Streaming services that run the batch jobs continuously."""
