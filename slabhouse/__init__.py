"""Warehouse loads, price analytics and forecasts for a steel plant, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few functions used in Python tasks are serialized
# with the task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
