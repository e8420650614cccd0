"""Preparation of language-model training data: archives, languages, licences,
tokens, duplicates, URL filters and packing, as DataFrame operators.

Functions that run inside tasks travel with them, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
