"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, each operator processes text of any length without truncation, treats null
text as empty, returns one row per input row (including duplicates), and returns an empty result for
empty input. Other columns are preserved unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
