"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators handle edge cases the same way:

- An id uniquely identifies a document. Rows with a null id are dropped, and duplicate ids are
  resolved by keeping the row whose text sorts last.
- Null text is treated as empty, and an invalid UTF-8 sequence as a replacement character. Texts
  are never truncated.
- Operators read only the columns they specify, so extra columns may have any name.
- Empty input produces an empty result with the usual schema.
- Ties are broken by id or content hash, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
