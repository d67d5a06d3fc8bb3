"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so extra input columns
cannot collide with internal ones. Null text is treated as empty, and text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
