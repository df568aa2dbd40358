"""Batch and streaming event analytics on PySpark: windows, rankings, alerts and reconciliation."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
