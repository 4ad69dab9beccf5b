"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames, plus a query that
applies it to a whole table of a data folder.  Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python tasks; ship them with the tasks by
# value so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
