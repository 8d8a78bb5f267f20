"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators take
documents as a DataFrame with a bigint `doc_id` and a `text` column, and ignore all other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
