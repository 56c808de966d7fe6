"""Corpus preparation for language-model training: filtering, deduplication, mixing, search and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Those that return
documents preserve all other columns, overwriting any that share a name with one of their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
