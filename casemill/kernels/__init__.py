"""Vectorized NumPy and Arrow kernels that run inside Spark tasks.

They are pickled by value, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
