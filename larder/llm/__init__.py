"""Prepare a text corpus for language-model training: filter, deduplicate, decontaminate, format and pack.

Unless documented otherwise, each operator takes documents with an integer ``doc_id`` and a ``text``
column, ignores all other columns, treats null text as an empty string, and returns one row per
input row, including duplicates.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Pickle this package by value so that executors do not need Larder installed.
register_pickle_by_value(sys.modules[__name__])
