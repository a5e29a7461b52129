"""Text preprocessing for language-model training: cleaning, deduplication, labelling, mixing and token files.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- other input columns are ignored, regardless of name. Operators with a ``carry`` argument pass through the columns
  it lists, except those whose names collide with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need numpy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
