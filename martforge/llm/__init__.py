"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, an operator reads the ``doc_id`` and ``text`` columns and returns every input row with its
output columns added. Other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow, regex and xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
