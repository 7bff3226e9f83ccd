"""LLM training data preparation: filtering, dedup, mixing, tokenization, sharding and search.

The text operators take a DataFrame of documents with `doc_id` and `text` columns. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
