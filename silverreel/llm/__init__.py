"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
