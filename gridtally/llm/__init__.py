"""LLM training data preparation: text extraction, filtering, deduplication and tokenisation.

Each operator takes DataFrames and returns a DataFrame. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
