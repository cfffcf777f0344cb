"""Prepare text corpora for language model training: extract, score, deduplicate and pack.

Operators that return their input rows pass extra columns through. Output columns overwrite input
columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
