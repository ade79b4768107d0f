"""Operators for preparing language-model training data: filtering, deduplication, tokenising."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
