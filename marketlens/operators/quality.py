"""What is wrong with a delivered daily feed, before anything is computed from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null
from marketlens.operators.joins import checked_broadcast
from marketlens.operators.timeseries import series_window

VALUES = ["price", "pe", "pb", "dividend_yield"]
#: A value that stands still is suspicious only if these all do.
QUOTED = ["price", "pe", "dividend_yield"]


def utc_date(stamp: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(stamp) / F.lit(86_400_000_000)).cast("int"))


def panel_calendar(feed: DataFrame) -> DataFrame:
    """``(obs_date, day_no)``: all days on which any series has a row, numbered in order.

    The days of a feed are bounded by its span, however many series it has.
    """
    days = feed.select("obs_date").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("obs_date")))


def feed_audit(feed: DataFrame) -> DataFrame:
    """Per series of the raw ``feed``: copies, missing days, gaps, and incomplete, stale and late rows.

    ``feed(series_id, obs_date, <values>, received_at)`` may hold a row several
    times.  A day is missing if the series has no row on it, lies between its
    first and last day, and another series has a row then.  These are counted as
    the distance between two numbered days, less the rows in between, so series
    are never matched with every day.
    """
    values = [nan_to_null(F.col(c)).alias(c) for c in VALUES]
    rows = feed.select("series_id", "obs_date", *values, "received_at").repartition("series_id")
    delivered = F.count(F.lit(1)).alias("delivered")
    days = rows.groupBy("series_id", "obs_date").agg(delivered, *[F.first(c).alias(c) for c in [*VALUES, "received_at"]])

    previous = {c: F.lag(c).over(series_window()) for c in ["obs_date", *QUOTED]}
    still = F.lit(True)
    for c in QUOTED:
        still = still & (F.col(c) == previous[c])
    days = days.select("*", F.datediff("obs_date", previous["obs_date"]).alias("gap"), still.alias("still"))

    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull()
    found = days.groupBy("series_id").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        (F.sum("delivered") - F.count(F.lit(1))).alias("n_copies"),
        F.max("gap").alias("max_gap_days"),
        F.count_if(~complete).alias("n_incomplete"),
        F.count_if("still").alias("n_stale"),
        F.count_if(utc_date(F.col("received_at")) > F.col("obs_date")).alias("n_late"),
    )
    calendar = checked_broadcast(panel_calendar(feed))
    for end in ("first", "last"):
        found = found.join(calendar.select(F.col("obs_date").alias(f"{end}_date"), F.col("day_no").alias(f"{end}_no")), f"{end}_date")
    missing = (F.col("last_no") - F.col("first_no") + 1 - F.col("n_days")).alias("n_missing_days")
    return found.select(
        "series_id", "first_date", "last_date", "n_days", "n_copies", missing, "max_gap_days", "n_incomplete", "n_stale", "n_late"
    )
