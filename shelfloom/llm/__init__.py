"""Preparation of training corpora: extraction, filtering, deduplication, mixing and token files.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so
additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
