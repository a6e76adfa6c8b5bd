"""Join strategies for small dimension tables with a checked size.

Calendars and zones are tiny, fixed tables, but a broadcast is only hinted
after their row count has been checked against a bound.  Beyond the bound
the joins fall back to plans that stay linear in the big side: an interval
join becomes an equi-join on exploded days, a band join an equi-join on
integer buckets of the band column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unhinted."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    date_col: str,
    start_col: str = "start_date",
    end_col: str = "end_date",
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each fact row to every interval with start <= date <= end.

    Small interval tables are broadcast and probed with the range condition.
    Large ones are exploded into one row per covered day and equi-joined on
    the date, which Spark can shuffle-join by key.
    """
    if fits_broadcast(intervals, max_rows):
        cond = (F.col(date_col) >= F.col(start_col)) & (F.col(date_col) <= F.col(end_col))
        return facts.join(F.broadcast(intervals), cond, how)
    # an interval that ends before it starts holds no day, but sequence() would count down
    days = intervals.where(F.col(start_col) <= F.col(end_col)).withColumn(
        "_day", F.explode(F.sequence(F.col(start_col), F.col(end_col)))
    )
    return facts.join(days, facts[date_col] == days["_day"], how).drop("_day")


def band_join(
    facts: DataFrame,
    bands: DataFrame,
    condition: Column,
    fact_key: Column,
    band_lo: str,
    band_hi: str,
    how: str = "left",
    bucket_width: float = 1.0,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join facts to bands (numeric ranges) with ``condition``.

    A small band table is broadcast; otherwise each band is exploded over the
    integer buckets ``floor(x / bucket_width)`` it spans and equi-joined on
    the fact's bucket before ``condition`` is applied.
    """
    if fits_broadcast(bands, max_rows):
        return facts.join(F.broadcast(bands), condition, how)
    w = float(bucket_width)
    spread = bands.where(F.col(band_lo) <= F.col(band_hi)).withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col(band_lo) / w).cast("long"), F.floor(F.col(band_hi) / w).cast("long")
            )
        ),
    )
    keyed = facts.withColumn("_fact_bucket", F.floor(fact_key / w).cast("long"))
    joined = keyed.join(spread, (F.col("_fact_bucket") == F.col("_bucket")) & condition, how)
    return joined.drop("_bucket", "_fact_bucket")
