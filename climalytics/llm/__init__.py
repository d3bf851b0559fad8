"""Operators that prepare text corpora for training language models.

Functions of this subpackage that run inside tasks are shipped to the workers by
value, so executors need NumPy and PyArrow but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
