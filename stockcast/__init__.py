"""Spark-native retail demand analytics and forecasting.

Operators take and return Spark DataFrames. The package is organised as:

* ``sources``   - declared schemas, table loading, file, database and model stores
* ``functions`` - reusable column expressions (text, dates, metrics, bucketing)
* ``operators`` - profiling, cleaning, joins, panel building, forecasting, reports
* ``plans``     - end-to-end runs composed from operators (load, increment, experiments)
* ``streaming`` - incremental ingestion with Structured Streaming
* ``jobs``      - one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent there whole, so that workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
