"""Operators that turn raw pages and documents into training data for language models.

Covers cleaning (``html_text``, ``url_lists``, ``quality``), redaction (``personal_data``, ``secret_scan``),
near-duplicate removal (``text_dedup``, ``vector_dedup``) and dataset assembly (``mixing``, ``packing``,
``sharding``). Nothing else in Dwellmark depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
