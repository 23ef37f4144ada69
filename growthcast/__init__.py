"""Forecast the future value of a cumulative counter from its first hours of data, using Spark."""

import sys

from pyspark import cloudpickle

from growthcast.grid import DEFAULT_GRID, Grid

__all__ = ["DEFAULT_GRID", "Grid"]
__version__ = "0.1.0"

# Pickle by value so that the few Python helpers used in tasks are serialized with the task, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
