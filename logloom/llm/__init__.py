"""Prepare language model training data from raw pages, documents and conversations.

Each operator takes DataFrames and returns a DataFrame. ``jobs`` applies the operators to the
tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
