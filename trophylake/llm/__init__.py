"""Operators that turn web pages and documents into training data for language models.

Covers token counting, URL filtering, article extraction, search, quality and toxicity scoring, passage deduplication,
near-duplicate removal, benchmark decontamination and data mixing. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
