"""Prepare text corpora for language-model training: filtering, deduplication, tokenisation and layout.

The operators read the columns ``doc_id`` and ``text``, and follow the same conventions:

* Null text is treated as an empty string, and an empty input yields an empty result. Texts are read in full.
* An operator that annotates, rewrites or filters documents passes all other columns through. Its output
  columns overwrite input columns of the same name.
* An operator that reports on documents returns one row per input row, with the id and its output columns.
* Ids may be null or duplicated. When selecting the smallest id, nulls sort last.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

from stockcast import errors

# Pickle this package by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
