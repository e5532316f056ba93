"""Prepare a text corpus for language model training: extraction, filtering, deduplication, mixing and sharding.

Each operator takes DataFrames and returns a DataFrame, and ``queries`` applies it to the tables in a data directory.
Unless documented otherwise, an operator returns every input row, including duplicates, with its output columns
added. These overwrite input columns of the same name, and all other input columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
