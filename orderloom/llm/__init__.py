"""Operators that prepare a text corpus for training language models.

Per-document operators are models with a method that maps a text column to a struct column, so they
need no shuffle and work on any DataFrame. Operators that compare rows take a DataFrame, read only
the columns they specify and return results keyed by ID.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
