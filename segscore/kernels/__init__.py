"""Vectorized numerical routines that run inside Spark tasks, on one batch or one bounded group at a time.

These modules depend only on NumPy, Arrow and each other. They are pickled by value with the tasks, so
this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
