"""Operators that turn raw documents and web pages into training data for language models.

All operators handle these edge cases the same way:

- Only an operator's documented columns are read, so extra columns can have any name.
- Rows with a null id are dropped, since results could not reference them.
- Null text is treated as empty, and long text is never truncated.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles empty texts, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
