"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface and a job of
the form ``job(spark, folder) -> DataFrame`` that applies it to the tables
``documents``, ``benchmark``, ``labels`` and ``pages`` found in a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors
# need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
