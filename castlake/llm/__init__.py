"""Preparation of text corpora for language-model training.

Every module holds one operator that takes and returns DataFrames, and one thin
job ``(spark, dataset_folder) -> DataFrame`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors travel whole, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
