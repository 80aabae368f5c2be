"""Page-view trend analytics on Apache Spark.

The package turns hourly page-count dump files into a daily table (a total and
24 hourly cells per page and day), ranks pages over a trailing month into a
trailing table (a total and 30 daily cells per page and anchor date), builds
top-ten reports from either table, and checks, repairs and reads back the
stored tables and report snapshots.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
expressions, so it composes with ``DataFrame.transform`` and is planned by
Catalyst.  Jobs that write (``viewtrends.plans``) keep the stored tables as
date-partitioned Parquet and replace whole date partitions, so reruns are
idempotent.
"""

__all__ = ["schemas"]
