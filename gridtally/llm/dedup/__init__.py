"""Deduplication of repeated lines, near-duplicate texts and near-duplicate embeddings."""
