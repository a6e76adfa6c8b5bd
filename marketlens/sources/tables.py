"""Loading the parquet tables and shaping them into the library's inputs.

Tables live as ``<name>.parquet`` under one folder.  ``market_rows`` is the
entry point of every market job: it removes re-delivered copies and hash
partitions by ``series_id`` in a single exchange, so the per-series windows,
aggregates and joins downstream reuse that partitioning instead of shuffling
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null

MARKET_VALUES = ["price", "pe", "pb", "dividend_yield"]
MARKET_COLUMNS = ["series_id", "obs_date", *MARKET_VALUES]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def market_rows(index_daily: DataFrame, keep_received: bool = False, values: list[str] | None = None) -> DataFrame:
    """One row per (series_id, obs_date) of the daily feed, hash partitioned by series.

    Re-delivered rows are identical copies, so any one of them stands for the
    key, and a distinct over any subset of columns holding the key still
    gives one row per key: ``values`` limits the value columns read (default
    all four).  NaN is turned into NULL so comparisons treat it as missing.
    """
    wanted = MARKET_VALUES if values is None else list(values)
    cols = [F.col("series_id"), F.col("obs_date")] + [nan_to_null(F.col(c)).alias(c) for c in wanted]
    if keep_received:
        cols.append(F.col("received_at"))
    # Copies are identical in every column, so a hash distinct inside the
    # series partitioning removes them with no second exchange.
    return index_daily.select(*cols).repartition("series_id").distinct()


def load_market(
    spark: SparkSession, data_dir: str, keep_received: bool = False, values: list[str] | None = None
) -> DataFrame:
    return market_rows(read_table(spark, data_dir, "index_daily"), keep_received, values)


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quote per series: (series_id, as_of, current_price)."""
    return read_table(spark, data_dir, "index_quotes").select(
        "series_id", "as_of", nan_to_null(F.col("current_price")).alias("current_price")
    )


def load_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event calendars: (calendar, event, start_date, end_date), bounds inclusive."""
    return read_table(spark, data_dir, "event_windows").select(
        "calendar", "event", "start_date", "end_date"
    ).dropDuplicates(["calendar", "event"])


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation zones: rectangles in P/E x dividend yield, edges inclusive."""
    return read_table(spark, data_dir, "valuation_zones").select(
        "zone", "pe_min", "pe_max", "dy_min", "dy_max"
    )
