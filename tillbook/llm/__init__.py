"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to the tables in a
data directory. IDs are integers or strings, and their type is preserved. They may be duplicated or
null; each operator documents how it handles those cases.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
