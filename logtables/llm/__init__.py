"""Operators that prepare web-scale text for training language models.

Python functions of this package run inside tasks. They are shipped with the
job, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
