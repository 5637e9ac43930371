"""Text corpus preprocessing for language model training.

Covers extraction (``html_extraction``), filtering (``toxicity``, ``licenses``, ``decontamination``),
near-duplicate and change detection (``jaccard_join``, ``merkle``), tokenisation (``bpe``, ``token_counts``)
and output (``token_files``, ``sharding``). Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
