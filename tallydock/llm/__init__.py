"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. It is pickled by value and shipped with each task that
uses it, so executors only need the third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
