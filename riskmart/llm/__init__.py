"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and returns one row per input row
with two struct columns: ``row`` holds the input's own columns untouched, so extra
columns can carry any name, and a second one holds what the operator found.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
