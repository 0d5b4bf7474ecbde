"""Executor-side Python helpers for file I/O, reading and writing workbooks, and matrix multiplication.

These modules import nothing from the rest of the library and are pickled by value with each task, so executors only
need NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
