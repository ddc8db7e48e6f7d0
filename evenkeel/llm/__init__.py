"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Each row is one document, even if its `doc_id` is null or duplicated.
Null text is treated as empty, and empty input produces empty output. Extra columns pass through unchanged,
unless they share a name with an output column, in which case they are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
