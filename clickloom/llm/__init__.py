"""Operators that prepare a text corpus for training a language model.

Each operator selects only the columns it needs, so extra input columns never collide with its internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
