"""Operators for preparing language-model training data at scale.

Code that runs in Python workers is serialized by value with each task, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
