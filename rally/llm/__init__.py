"""Operators for preparing language-model training data: filtering, de-duplication, search, encoding and packing.

The functions that run on executors are pickled by value, so executors need the
third-party libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
