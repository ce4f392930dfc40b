"""Text corpus preparation for language model training: extraction, filtering, deduplication and encoding.

Operators take a DataFrame and return it with result columns added. Unless documented otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- nulls in other columns are passed through;
- duplicate rows are preserved and get identical results;
- an empty input produces an empty result with the usual schema;
- result columns overwrite input columns of the same name, and all other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
