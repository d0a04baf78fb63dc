"""DataFrame transformations for the accounting pipeline."""
