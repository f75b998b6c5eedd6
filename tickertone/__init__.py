"""Stock sentiment analysis of forum posts with Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` transform DataFrames, ``sources``
reads and writes them, ``jobs`` and ``streaming`` maintain warehouse tables, and ``plans`` combines these into
pipelines over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the library's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
