"""Operators that turn a web-scale corpus into training data for language models.

Each operator module takes and returns DataFrames. `jobs` applies them to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
