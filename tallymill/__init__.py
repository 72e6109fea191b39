"""Spark jobs for trip metrics, GDP tables, trade data, table profiles and sentiment terms."""

import sys

from pyspark import cloudpickle

# Pickle Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
