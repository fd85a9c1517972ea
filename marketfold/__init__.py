"""marketfold: market-data and portfolio analytics as Spark DataFrame jobs.

The package curates overlapping daily price feeds into a de-duplicated star
schema, screens stocks, builds volatility features and forecasts, estimates
shrunk covariances, solves bounded minimum-variance allocations for investor
risk tiers, backtests them against a benchmark after trading costs, and scores
investor questionnaires.

Layout:

* ``functions``  column expressions (ticker spellings, rounding, dates)
* ``sources``    readers of raw tables and landed files, writers of snapshots
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the jobs: each ``name(spark, root)`` reads raw tables under
                 ``root`` and returns the job's result DataFrame
* ``streaming``  incremental ingestion and refresh of nightly files
"""

__all__ = ["constants", "schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, the
# allocation solver) travel by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
