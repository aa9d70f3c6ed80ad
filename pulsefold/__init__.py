"""Athlete health and performance data on Spark: rides, blood results, bookings and lifts."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors need NumPy and PyArrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
