"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need NumPy and PyArrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
