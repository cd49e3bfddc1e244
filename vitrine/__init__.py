"""Retail warehouse, analytics and forecasting jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so executors can run the NumPy helpers without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
