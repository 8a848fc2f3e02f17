"""Quote-feed ingestion, layered lake and slowly changing dimensions on Spark.

The library turns JSON exchange-rate feeds into analytics-ready tables:
fetched responses are parsed and quarantined (``sources``), landed as
partitioned Parquet (bronze), cleaned into silver, staged and merged into a
latest-value (Type 1) and a full-history (Type 2) dimension
(``operators``), in batch (``plans``) or as Structured Streaming jobs
(``streaming``).  Every operator is a function from DataFrames to a
DataFrame; paths, keys, tracked columns and clocks are parameters.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run by Python workers (the fetch, the history fold, the
# incremental state) are shipped by value, so executors need no installed
# copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
