"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns and ignores all other columns, regardless of their names.
Null text is treated as an empty string. Nothing else in the library depends on this package.

The package is pickled by value with each task, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
