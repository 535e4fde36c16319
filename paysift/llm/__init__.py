"""Prepares text corpora for training language models: filtering, deduplication, mixing and tokenization.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. They share these rules:

- Null text is treated as empty, and input text is never truncated.
- Scorers and the tokenizer add columns to their input, overwriting existing columns with the same name.
- The other operators select only the columns they need, so extra columns cannot cause name collisions. They identify
  rows by id and drop rows with a null id.
- Empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
