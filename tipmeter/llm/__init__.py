"""Operators that prepare a text corpus for training language models.

Most operators take a DataFrame with `doc_id` and `text` and return the same rows with result
columns appended. Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string. Texts are never truncated.
- Each input row produces one output row, so empty input produces empty output.
- Duplicate rows get identical results. Rows that share a `doc_id` count as one document when
  documents are counted or ordered, but each row is evaluated on its own text.
- Other columns pass through unchanged, including nulls. An input column with the same name as a
  result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
