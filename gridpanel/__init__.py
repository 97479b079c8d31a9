"""Spark pipelines that join electricity prices, generation and weather into a state-month panel."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Python helpers by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
