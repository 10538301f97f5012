"""Training corpus preparation: filtering, deduplication, mixing, packing and search.

Operators that return their input rows preserve all input columns, regardless of name. A result
column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
