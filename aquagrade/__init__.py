"""Grade, model, explain and explore water-quality measurements with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
