"""Rank and classify records at scale with PySpark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``models`` the
estimators, ``sources`` readers and writers, ``streaming`` the streaming jobs and ``plans`` the
batch jobs that combine them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
