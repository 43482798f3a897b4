"""Operators that turn a raw corpus into training data for language models.

Document DataFrames have ``doc_id`` and ``text`` columns, and vector DataFrames have ``vec_id`` and
``embedding``. Other columns may have any name: operators ignore them or pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
