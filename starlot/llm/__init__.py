"""Training corpus preparation: extraction, filtering, deduplication, mixing and tokenization.

Functions that these operators run on executors are pickled by value, so executors need the
third-party packages but do not need starlot installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
