"""Prepare text for language model training: filtering, deduplication, anonymisation, mixing and encoding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They share these rules:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Ids may be duplicated or null. Each input row is treated as a separate document.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. Output columns overwrite passthrough columns of the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
