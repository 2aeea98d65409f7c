"""Property price modelling on Spark: data quality, features, models, scoring and drift."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy helpers used inside tasks are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
