"""Batch and streaming analytics for 5v5 hero match telemetry."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
