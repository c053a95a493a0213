"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. A *word* is a run of characters
other than ASCII whitespace, and null text has no words. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
