"""Operators that turn a text corpus into training data for language models.

Documents are rows of ``doc_id`` and ``text``. Every operator processes the full text, treats null
text as empty, and returns an empty result with the usual schema for empty input. Extra input
columns are either dropped or passed through; output columns overwrite inputs of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
