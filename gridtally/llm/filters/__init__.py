"""Document scoring and filtering by quality, likelihood and benchmark contamination."""
