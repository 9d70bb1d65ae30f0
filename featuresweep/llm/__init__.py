"""Operators that turn a raw text corpus into training data for language models.

All operators follow three conventions. Null text is treated as empty. Columns that an operator does not
read are passed through unchanged or omitted from its report, regardless of their names. Output columns
overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
