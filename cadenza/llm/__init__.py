"""Operators that turn a crawl into training data for language models."""

import sys

from pyspark import cloudpickle

# Task functions travel with their job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
