"""Text corpus preparation for language model training: deduplication, filtering, scoring and mixing.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` and returns one row per input row,
so empty input produces empty output. Extra input columns never affect an operator's behaviour. When they are passed
through, a result column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
