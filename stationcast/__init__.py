"""Spark jobs that clean, explore, forecast and explain the readings of many weather stations."""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need NumPy and PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
