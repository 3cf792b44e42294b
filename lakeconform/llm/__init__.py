"""Text corpus preparation for language model training: filtering, deduplication, scrubbing, scoring and packing.

Operators take DataFrames and select only the columns they need, so extra input columns never cause name collisions.
``jobs`` runs each operator on a directory of tables. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
