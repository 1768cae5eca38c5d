"""Spark jobs for variant ingestion, gene mapping and association scans."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value into task closures, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
