"""Prepare text for training language models: score, deduplicate, decontaminate, mix and format it.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- Null text is treated as empty, and texts are never split or truncated for processing.
- A document's key is the combination of its id and text. Rows that match on both are the same
  document and get the same result; rows with a duplicate or null id are distinguished by text.
- Documents are ordered by id (nulls last), then by a hash of the text.
- Other columns are never read, regardless of their names. When rows are passed through, an
  operator's output column overwrites any input column with the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
