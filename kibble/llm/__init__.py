"""Operators for preparing language-model training text, each a Spark job over whole tables."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
