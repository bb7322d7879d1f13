"""Text corpus preparation for language model training.

The operators take and return DataFrames. Documents have a ``doc_id`` and a ``text``. Any other
column passes through, unless a result column with the same name overwrites it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
