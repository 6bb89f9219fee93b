"""Preparing text corpora for language-model training: filters, duplicate removal, scans and encoding.

Every operator takes DataFrames and returns a DataFrame. Functions of
``(spark, location)`` in ``queries`` apply them to the tables under a location.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
