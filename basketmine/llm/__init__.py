"""Text corpus preprocessing for language-model training.

Row-level functions are column expressions and leave other columns unchanged. Functions that compare
rows take and return DataFrames, and read only the columns they name. Null text is always treated as
an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
