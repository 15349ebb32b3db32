"""Operators that transform a raw text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` column and a ``text`` column; both may contain nulls or duplicates.
Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
