"""Text corpus preprocessing for language models: filtering, deduplication, decontamination, search and tokenization.

Operators take documents as a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in staffscope
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
