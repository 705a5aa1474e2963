"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Output columns overwrite input columns of the
same name; all other columns pass through unchanged, regardless of their names. Inputs may be evaluated more than
once, so they must be deterministic. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
