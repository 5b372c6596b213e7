"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. They read
only the columns they need, so extra columns never affect them, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
