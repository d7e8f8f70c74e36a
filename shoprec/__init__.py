"""Product recommendations on Spark, from raw JSON Lines reviews to a ranked list for every user."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers ship with each task and executors need not install shoprec.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
