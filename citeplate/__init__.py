"""Spark jobs for lookup-adjusted totals, patent citation analysis and licence-plate photo indexes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
