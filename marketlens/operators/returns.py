"""Holding returns and CAGR of buying on labelled days, and their summaries.

Entries are (series_id, event, behavior, obs_date) rows: days carrying one
behavior label inside one event.  Each is valued at the series' quote
(``current_price`` on ``as_of``).  Ranking windows are partitioned by
(series_id, event, behavior), which the series-partitioned input already
satisfies, and the top-k filters run as ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import finite_or_null, round_half_even
from marketlens.functions.text import fixed
from marketlens.operators.events import NO_EVENT, rows_by_event

ENTRY_KEYS = ["series_id", "event", "behavior"]


def with_returns(df: DataFrame) -> DataFrame:
    """Add days, return_pct and cagr_pct from price, current_price and as_of.

    NULL wherever an input is NULL, the price is 0, the holding period is 0
    days (CAGR only) or the result is not finite; negative days follow the
    formula.
    """
    days = F.datediff(F.col("as_of"), F.col("obs_date"))
    ratio = F.try_divide(F.col("current_price"), F.col("price"))
    ret = finite_or_null(F.try_divide(F.col("current_price") - F.col("price"), F.col("price")) * 100.0)
    exponent = F.try_divide(F.lit(365.0), days.cast("double"))
    cagr = finite_or_null((F.pow(ratio, exponent) - 1.0) * 100.0)
    return df.withColumns(
        {
            "days": days.cast("int"),
            "return_pct": ret,
            "cagr_pct": F.when((F.col("price") != 0) & (days != 0), cagr),
        }
    )


def holding_returns(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each row to its series' quote (left) and compute the returns."""
    q = quotes.select("series_id", "as_of", "current_price")
    return with_returns(df.join(q, "series_id", "left"))


def holding_returns_at(df: DataFrame, current_price: float, as_of) -> DataFrame:
    """Returns valued at one given price and date for every series."""
    return with_returns(
        df.withColumns({"current_price": F.lit(float(current_price)), "as_of": F.lit(as_of).cast("date")})
    )


def behavior_entries(labelled: DataFrame, events: DataFrame, calendar: str = "returns") -> DataFrame:
    """Candidate buy days: each labelled row under its events and under '-'."""
    return rows_by_event(labelled, events, calendar)


def rank_entries(entries: DataFrame) -> DataFrame:
    """``rank`` from 1 per (series, event, behavior): CAGR desc, NULLs last, then date."""
    w = Window.partitionBy(*ENTRY_KEYS).orderBy(F.desc_nulls_last("cagr_pct"), F.asc("obs_date"))
    return entries.withColumn("rank", F.row_number().over(w))


def best_entries(entries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-CAGR entries per group, position 1 = best; NULL CAGRs skipped."""
    w = Window.partitionBy(*ENTRY_KEYS).orderBy(F.desc("cagr_pct"), F.asc("obs_date"))
    ranked = entries.where(F.col("cagr_pct").isNotNull()).withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position") <= k)


def worst_entries(entries: DataFrame, k: int = 3) -> DataFrame:
    """The last ``k`` entries of the descending order, kept in that order (position k = worst)."""
    rev = Window.partitionBy(*ENTRY_KEYS).orderBy(F.asc("cagr_pct"), F.desc("obs_date"))
    grp = Window.partitionBy(*ENTRY_KEYS)
    valued = entries.where(F.col("cagr_pct").isNotNull())
    ranked = valued.withColumn("_rev", F.row_number().over(rev)).where(F.col("_rev") <= k)
    kept = F.count(F.lit(1)).over(grp)
    return ranked.withColumn("position", (kept - F.col("_rev") + 1).cast("int")).drop("_rev")


def return_kpis(entries: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Best/worst CAGR and return, mean holding days and years, entry count per group."""
    by = by or ENTRY_KEYS
    out = entries.groupBy(*by).agg(
        F.max("cagr_pct").alias("max_cagr_pct"),
        F.min("cagr_pct").alias("min_cagr_pct"),
        F.max("return_pct").alias("best_return_pct"),
        F.min("return_pct").alias("worst_return_pct"),
        F.avg("days").alias("avg_days"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    return out.withColumns(
        {
            "avg_days_int": F.col("avg_days").cast("long"),
            "avg_years": round_half_even(F.col("avg_days") / 365.0, 1),
        }
    )


def return_narratives(kpis: DataFrame) -> DataFrame:
    """One sentence per group naming the top CAGR and the mean holding time."""
    event_name = F.when(F.col("event") == F.lit(NO_EVENT), F.lit("normal market")).otherwise(F.col("event"))
    text = F.concat(
        F.lit("During "),
        event_name,
        F.lit(", "),
        F.col("behavior"),
        F.lit(" behavior yielded up to "),
        fixed(F.col("max_cagr_pct"), 2),
        F.lit("% CAGR over an average duration of "),
        fixed(F.col("avg_years"), 1),
        F.lit(" years ("),
        F.col("avg_days_int").cast("string"),
        F.lit(" days)."),
    )
    ok = F.col("max_cagr_pct").isNotNull() & F.col("avg_days").isNotNull()
    return kpis.withColumn("narrative", F.when(ok, text))


def forward_returns(tagged: DataFrame, years: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """What each day's price had become after some ``years``: ``(series_id, zone, horizon_years, cagr_pct, lost)``.

    ``tagged(series_id, obs_date, price, pe, dividend_yield, zone)`` holds market
    rows; those with a price above 0 and both ratios are start days, outside all
    zones under '-'.  The end is the first price above 0 at least 365 days a year
    later; start days without one are left out.  Ends are found in one backward
    pass over a series, in which each start day waits at the day it asks about.
    """
    priced = tagged.where(F.col("price") > 0)
    row = F.struct("obs_date", "price")
    rows = priced.select("series_id", F.col("obs_date").alias("day"), row.alias("end"), F.lit(None).cast("int").alias("horizon_years"), row.alias("start"), "zone")
    starts = priced.where(F.col("pe").isNotNull() & F.col("dividend_yield").isNotNull())
    starts = starts.withColumn("horizon_years", F.explode(F.array(*map(F.lit, years))))
    waiting = starts.select(
        "series_id",
        F.date_add("obs_date", F.col("horizon_years") * 365).alias("day"),
        F.lit(None).cast(rows.schema["end"].dataType).alias("end"),
        "horizon_years",
        row.alias("start"),
        F.coalesce("zone", F.lit(NO_EVENT)).alias("zone"),
    )
    backward = Window.partitionBy("series_id").orderBy(F.desc("day"), F.asc_nulls_first("horizon_years"))
    end = F.last("end", ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = rows.unionAll(waiting).withColumn("end", end).where(F.col("horizon_years").isNotNull() & F.col("end").isNotNull())
    days = F.datediff("end.obs_date", "start.obs_date")
    growth = F.pow(F.col("end.price") / F.col("start.price"), 365.0 / days)
    lost = F.col("end.price") < F.col("start.price")
    return met.select("series_id", "zone", "horizon_years", ((growth - 1) * 100).alias("cagr_pct"), lost.alias("lost"))
