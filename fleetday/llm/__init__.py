"""Operators that prepare text and embeddings for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and next to it the job that applies it to a folder of
tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package are sent to the executors with the tasks that use
# them, so a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
