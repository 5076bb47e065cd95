"""Operators that prepare a text corpus for training a language model. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

# Serialize executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
