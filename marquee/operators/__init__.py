"""General-purpose DataFrame operators that stay distributed under heavy key skew."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
