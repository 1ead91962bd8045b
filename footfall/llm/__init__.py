"""LLM training data preparation: filtering, deduplication, scoring, packing and archiving.

No other Footfall module imports this package. Its operators take a DataFrame of documents with
at least `doc_id` and `text` columns, and treat null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need Footfall installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
