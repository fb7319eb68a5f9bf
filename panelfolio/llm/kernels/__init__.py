"""Kernels that the corpus operators run inside Spark tasks, on batches of bounded size.

They are pickled by value with the tasks that use them, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
