"""Operators that prepare a text corpus for training a language model.

Spark handles partitioning, shuffling and aggregation. Within a task, NumPy and Arrow process batches
of bounded byte size; a text that exceeds the limit is processed whole, in its own batch.

Operators that add columns work row by row: they preserve all rows, including duplicates, and all
columns, except that an input column with the same name as an output column is overwritten. The
other operators read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
