"""Text corpus preprocessing for language model training.

Filtering: ``quality``, ``toxicity``, ``licenses``. Deduplication: ``exact_dedup``, ``line_dedup``,
``jaccard_join``. Model input: ``sentence_pieces``, ``packing``, ``chat``. Search: ``neighbours``.
``queries`` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
