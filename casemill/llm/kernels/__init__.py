"""Vectorized kernels that the training-data operators run inside Spark tasks.

Each kernel processes one bounded batch, block or bucket. Kernels are pickled by value with the
tasks, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
