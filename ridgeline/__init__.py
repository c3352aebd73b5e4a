"""ridgeline: market, house-price, sensor and staging data jobs on Spark.

Every job is a plain function from DataFrames (or table folders) to a
DataFrame, built from Spark SQL expressions so Catalyst can push filters and
prune columns down to the Parquet scans.  Sub-packages:

- ``sources``   readers and writers: CSV, text, Parquet, JDBC, warehouse,
                keyed store, XML, topic records.
- ``functions`` column expressions: lenient number and date parsing, JSON
                decoding, synthetic values, tokenising, user-defined functions.
- ``operators`` relational building blocks: skew-aware joins, multiset
                comparison, per-key top-N, price bands, statistics, sequence
                gaps.
- ``plans``     the data jobs themselves, one function per job, reading the
                named tables under a folder.
- ``streaming`` Structured Streaming versions of the topic jobs.

``ridgeline.session`` builds sessions and finds the shared work folder;
``ridgeline.jobs`` is the command line for the production jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run on executors (pandas UDFs,
# per-partition folds, stream writers) are shipped by value, so executors
# need pandas and numpy but not this package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
