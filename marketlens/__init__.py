"""marketlens: market-behavior and bond analytics as Spark DataFrame jobs.

Every operator is a plain function from DataFrame(s) to a DataFrame, so it
composes with ``DataFrame.transform`` and lets Catalyst plan the whole job:

* ``marketlens.sources``   - table loading, CSV ingest, ticket validation, sinks
* ``marketlens.functions`` - reusable Column expressions (labels, rounding, text)
* ``marketlens.operators`` - time-series windows, behavior labels, event returns,
  bond schedules and yields, regression models and forecasts
* ``marketlens.plans``     - end-to-end jobs over a folder of parquet tables
* ``marketlens.streaming`` - incremental versions of the feed-driven jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value into pandas-UDF closures.

    Grouped-map and map-in-pandas steps then run on executors that do not
    have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
