"""Corpus preparation for language-model training: extraction, filtering, deduplication and mixing.

Nothing else in Hubloom imports this package. See ``README.md`` in this directory for a guide.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
