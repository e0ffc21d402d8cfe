"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column, and reads only the columns named in
its docstring. Invalid UTF-8 bytes are decoded as U+FFFD; filters pass them through unchanged. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
