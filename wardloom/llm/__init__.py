"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Every operator processes its input without
truncation or sampling and ignores extra columns, regardless of their names. ``wardloom.llm.queries`` applies the
operators to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
