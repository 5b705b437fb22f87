"""lakeshore: retail data-engineering jobs written as Spark DataFrame, SQL and
Structured Streaming operators over plain Parquet and delimited files.

Layout:
  functions/  column expressions (id, date and amount parsing, field counting, name cleanup)
  sources/    readers: named tables, header-grouped delimited files, JSON, JDBC, web fetches
  operators/  reusable table operations: DML, merge, change capture, SCD2, windows, file upkeep
  plans/      end-to-end jobs and reports over the retail tables, one function per job
  streaming/  file streams, streaming aggregation and upserting sinks
"""

import sys


def _ship_with_tasks() -> None:
    """Serialise this package's functions by value into Spark tasks, so executors
    run the few Python steps (``mapInPandas``, ``foreachBatch``) without having the
    package installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
