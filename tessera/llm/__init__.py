"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames and a ``*_job(spark, folder)``
entry point that applies it to a folder's tables.  Python steps are shipped to
the workers by value, so executors need only PySpark, NumPy and PyArrow (and
the tokeniser libraries where a module names one).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
