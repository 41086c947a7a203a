"""Operators that prepare a text corpus for training language models.

The `jobs` module binds them to input tables. Unless documented otherwise, an operator returns one row per input row,
including duplicates, so empty input produces empty output. Texts are never truncated, and an added column overwrites
any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
