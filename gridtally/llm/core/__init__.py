"""Shared operator utilities: Arrow tasks, ragged arrays, word splitting and model fitting."""
