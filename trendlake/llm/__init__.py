"""Operators that prepare text corpora for training language models.

Each module holds one operator taking and returning DataFrames.  Operators
whose work runs in Python tasks exchange Arrow batches with Spark, which
partitions, shuffles and sorts the rows.  Task functions travel to the
executors by value, so a cluster needs the same Python packages but not this
library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
