"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, each input row produces one output row (including duplicates and null ids),
empty input produces empty output, and extra columns are ignored regardless of name. Filters,
which return the documents themselves, pass extra columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
