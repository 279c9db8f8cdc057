"""Operators that prepare text and embeddings for language model training.

All operators follow three conventions:

- An operator reads only its documented columns, such as ``doc_id`` and ``text``. Extra columns
  never affect it, regardless of their names.
- An id is an integer that identifies one document, though exact duplicate rows are allowed. Null
  ids are treated like any other id unless an operator documents otherwise.
- Reused intermediate results are written to ``spark.checkpoint.dir``, and all randomness comes
  from seeded hashes, so results stay deterministic after executor loss.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
