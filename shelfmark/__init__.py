"""Shelfmark: a book registry on Spark, from raw submissions to trusted tables and cited answers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Python worker helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
