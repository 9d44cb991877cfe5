"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Every operator takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Except for
packing, each returns the input rows with an additional struct column named by the ``output`` argument.
All operators follow these rules:

* Null text is treated as an empty string, and long texts are never truncated.
* Every input row produces one output row, including duplicate rows and rows with a null ``doc_id``.
* Other columns pass through unchanged, regardless of their names or null values. The only exception
  is an existing column with the name given by ``output``, which is replaced.
* Empty input produces an empty result with the usual schema.

Intermediate tables are checkpointed to the shared directory set by ``spark.checkpoint.dir``, so losing
an executor only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
