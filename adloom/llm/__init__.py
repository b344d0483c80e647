"""Operators that prepare a text corpus for training language models.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so empty input produces empty output;
- rows with the same id and text are treated as one document and get the same result;
- documents are ordered by id, nulls last, with a hash of the text as the tiebreaker;
- other columns are never read, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
