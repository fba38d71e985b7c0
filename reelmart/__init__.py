"""Warehouse, reports and models for a film shop's reviews, session logs and purchases."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
