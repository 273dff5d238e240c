"""Curate the tables and metadata of a multi-site EEG study on Spark.

``plans`` and ``streaming`` contain the runnable jobs, ``operators`` the DataFrame transformations they are built
from, ``functions`` the column expressions, ``sources`` the readers and writers, ``scaling`` the skew-resistant
utilities and ``model`` the study definitions.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
