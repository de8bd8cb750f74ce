"""Load forecasting and anomaly detection for factory power meters, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
