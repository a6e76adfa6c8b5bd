"""How far a market event took an index down, and when it was back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import checked_broadcast


def event_impacts(market: DataFrame, events: DataFrame) -> DataFrame:
    """The fall and recovery of each series in each of ``events(calendar, event, start_date, end_date)``.

    The base is the last price before the event, the trough the lowest price in
    it, on its first day if there are several.  A series has recovered on the
    first day from then on whose price is at least the base again, within the
    event or after it.  Only prices above 0 count; a series without a base or a
    trough has no row.  Both passes reduce a series to one row for each event
    before anything is moved.
    """
    prices = market.where(F.col("price") > 0).select("series_id", "obs_date", "price")
    key = ["series_id", "calendar", "event"]
    until = prices.join(checked_broadcast(events), F.col("obs_date") <= F.col("end_date"))
    day = F.struct("obs_date", "price")
    before = F.col("obs_date") < F.col("start_date")
    found = until.groupBy(*key).agg(
        F.max(F.when(before, day)).alias("base"), F.min(F.when(~before, F.struct("price", "obs_date"))).alias("trough")
    )
    found = found.where(F.col("base").isNotNull() & F.col("trough").isNotNull()).select(
        *key,
        F.col("base.obs_date").alias("base_date"),
        F.col("base.price").alias("base_price"),
        F.col("trough.obs_date").alias("trough_date"),
        F.col("trough.price").alias("trough_price"),
    )
    again = (F.col("obs_date") >= F.col("trough_date")) & (F.col("price") >= F.col("base_price"))
    back = prices.join(found.select(*key, "trough_date", "base_price"), "series_id").where(again)
    back = back.groupBy(*key).agg(F.min("obs_date").alias("recovery_date"))
    return found.join(back, key, "left").select(
        *found.columns[:-1],
        "trough_price",
        ((F.col("trough_price") / F.col("base_price") - 1) * 100).alias("fall_pct"),
        "recovery_date",
        F.datediff("recovery_date", "base_date").alias("recovery_days"),
    )
