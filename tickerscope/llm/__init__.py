"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames of documents or vectors; ``jobs``
applies them to a folder of tables. Functions that run in Python workers are
shipped by value, so executors need NumPy and PyArrow but not this package.
"""

import sys

from tickerscope.functions.udfs import ship_by_value

ship_by_value(sys.modules[__name__])
