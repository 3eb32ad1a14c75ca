"""Operators that turn raw documents and web pages into training data for language models.

Each module holds one operator: a function from DataFrame to DataFrame with its parameters,
and the job that applies it to a folder's tables. Work on whole texts runs as numpy over
Arrow batches inside tasks; Spark partitions, joins and groups the results.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the tasks that call them, so a
# cluster needs no copy of the package on its workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
