"""Spark jobs that find and measure mispricing in five-minute up/down prediction markets."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
