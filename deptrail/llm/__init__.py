"""Operators for building language-model training corpora, and the queries that apply them."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors with their code, so only the driver needs it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
