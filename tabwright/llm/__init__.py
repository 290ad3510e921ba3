"""Preparing text corpora for training language models.

Each module holds one operator. An operator takes a DataFrame and column names and returns a
DataFrame, keeps no state on the driver beyond model-sized values, and states in its docstring what
it does with nulls, empty texts, ties and repeated rows.

``jobs`` applies the operators, with the settings used in production, to the tables
``documents``, ``conversations``, ``embeddings`` and ``labels`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so that executors need the libraries
# that this package imports, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
