"""LLM training data preparation: filtering, deduplication, scanning, tokenization and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
