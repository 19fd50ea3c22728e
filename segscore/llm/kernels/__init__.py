"""Compute kernels that the corpus operators run inside Spark tasks, on one batch or bounded group at a time.

These modules import only third-party libraries and each other. They are pickled by value and shipped
with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
