"""Prepare a text corpus for training language models: filter, deduplicate, mix and pack it.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column. They select only the
columns they need, so extra columns never cause name collisions. ``queries`` applies each operator
to a directory of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
