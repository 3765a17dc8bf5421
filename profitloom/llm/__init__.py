"""Operators that prepare web pages and documents for training language models.

Task code of this subpackage is shipped with each job, so executors need the
third-party libraries but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
