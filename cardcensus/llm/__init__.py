"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, empty input produces empty output, other columns pass
through unchanged, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
