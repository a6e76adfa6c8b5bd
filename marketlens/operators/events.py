"""Market events: calendars of named date windows, and rows inside them.

Calendars are data: ``(calendar, event, start_date, end_date)`` with both
bounds inclusive.  The event name '-' stands for "no event", meaning the
whole history (events included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import fits_broadcast, interval_join

NO_EVENT = "-"
DEFAULT_CALENDAR = "returns"


def calendar_events(events: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    return events.where(F.col("calendar") == F.lit(calendar)).select("event", "start_date", "end_date")


def filter_event(df: DataFrame, events: DataFrame, event: str, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """Rows inside one event (inclusive); '-' keeps the whole history."""
    if event == NO_EVENT:
        return df
    one = calendar_events(events, calendar).where(F.col("event") == F.lit(event))
    return interval_join(df, one, "obs_date").drop("event", "start_date", "end_date")


def rows_by_event(df: DataFrame, events: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """Every row under each event of ``calendar`` it falls in, plus under '-'.

    A row inside an event therefore appears twice: once for the event and
    once for the whole history.
    """
    inside = interval_join(df, calendar_events(events, calendar), "obs_date").drop("start_date", "end_date")
    whole = df.withColumn("event", F.lit(NO_EVENT))
    return inside.unionByName(whole)


def tag_events(df: DataFrame, events: DataFrame) -> DataFrame:
    """One row per input row and calendar, naming the covering event or NULL.

    The calendar names are gathered into one row, which is attached to every
    input row, expanded and left-joined to the events.
    """
    names = events.agg(F.sort_array(F.collect_set("calendar")).alias("_names")).withColumn("_one", F.lit(1))
    attached = df.withColumn("_one", F.lit(1)).join(F.broadcast(names), "_one")
    expanded = attached.withColumn("calendar", F.explode("_names")).drop("_one", "_names")
    ev = events.select(
        F.col("calendar").alias("_cal"), "event", F.col("start_date").alias("_s"), F.col("end_date").alias("_e")
    )
    cond = (
        (F.col("calendar") == F.col("_cal")) & (F.col("obs_date") >= F.col("_s")) & (F.col("obs_date") <= F.col("_e"))
    )
    return expanded.join(F.broadcast(ev) if fits_broadcast(ev) else ev, cond, "left").drop("_cal", "_s", "_e")


def tag_month_events(monthly: DataFrame, events: DataFrame, calendar: str = "monthly") -> DataFrame:
    """Tag 'yyyy-MM' rows with the event whose bounds hold the month's first day."""
    first_day = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    withday = monthly.withColumn("_first_day", first_day)
    tagged = interval_join(withday, calendar_events(events, calendar), "_first_day", how="left")
    return tagged.drop("_first_day", "start_date", "end_date")
