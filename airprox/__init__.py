"""Restricted-airspace monitoring on Spark: detect aircraft inside or near restricted zones and score their risk."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
