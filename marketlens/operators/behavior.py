"""Market-behavior labels and the statistics built on them.

A day's behavior is read from the joint move of price, P/E and dividend
yield against the series' previous trading day.  Two rules exist:

* ``strict`` - a flat or missing move is 'neutral' and forces 'Mixed Signal';
  a series' first row is '-'.  Every statistic and return job uses it.
* ``binary`` - a flat or missing move counts as 'down', so the first row is a
  regular label (usually 'Mixed Signal').  Shown beside the price history.

Labels are always computed on a series' full history, before any date
filter, so an event's first day still sees its real predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import (
    BEHAVIOR_COLUMNS,
    BEHAVIORS,
    DEFENSIVE_PLAY,
    FIRST_ROW,
    GROWTH_DOMINANT,
    MIXED_SIGNAL,
    SPECULATIVE_CAUTION,
    UNCERTAIN_OUTLOOK,
    behavior_from_directions,
    binary_direction,
    direction,
)
from marketlens.functions.text import fixed
from marketlens.operators.joins import band_join
from marketlens.operators.timeseries import series_window


def classify_behavior(df: DataFrame, mode: str = "strict", out: str = "behavior") -> DataFrame:
    """Add the behavior label of each market row (``mode`` 'strict' or 'binary')."""
    w = series_window()
    lags = {c: F.lag(c).over(w) for c in ("price", "pe", "dividend_yield")}
    if mode == "strict":
        dirs = [direction(F.col(c), lags[c]) for c in ("price", "pe", "dividend_yield")]
        first = F.row_number().over(w) == 1
        label = F.when(first, F.lit(FIRST_ROW)).otherwise(behavior_from_directions(*dirs))
    elif mode == "binary":
        dirs = [binary_direction(F.col(c), lags[c]) for c in ("price", "pe", "dividend_yield")]
        label = behavior_from_directions(*dirs)
    else:
        raise ValueError(f"unknown behavior mode {mode!r}")
    return df.withColumn(out, label)


def annotated_history(df: DataFrame, fill: bool = False) -> DataFrame:
    """Price, P/E and yield per day with trend arrows and the binary label.

    With ``fill`` the shown ratios are forward-filled and the arrows follow
    the shown values; the label always uses the delivered values.
    """
    w = series_window()
    labelled = classify_behavior(df, mode="binary")
    if fill:
        ffw = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        labelled = labelled.withColumns(
            {c: F.last(c, ignorenulls=True).over(ffw) for c in ("pe", "dividend_yield")}
        )
    arrows = {
        f"{c}_arrow": F.when(binary_direction(F.col(c), F.lag(c).over(w)) == "up", F.lit("↑")).otherwise(
            F.lit("↓")
        )
        for c in ("pe", "dividend_yield")
    }
    return labelled.withColumns(arrows).select(
        "series_id", "obs_date", "price", "pe", "dividend_yield", "pe_arrow", "dividend_yield_arrow", "behavior"
    )


def behavior_values(labelled: DataFrame) -> DataFrame:
    """Distinct (series_id, behavior) pairs, '-' included."""
    return labelled.select("series_id", "behavior").distinct()


def behavior_frequency(labelled: DataFrame) -> DataFrame:
    """Days per label per series with its frequency rank (days desc, label asc)."""
    counts = labelled.groupBy("series_id", "behavior").agg(F.count(F.lit(1)).alias("days"))
    rank_w = Window.partitionBy("series_id").orderBy(F.desc("days"), F.asc("behavior"))
    return counts.withColumn("freq_rank", F.row_number().over(rank_w))


def monthly_behavior_matrix(labelled: DataFrame) -> DataFrame:
    """Per series and 'yyyy-MM' month, zero-filled day counts of the five labels.

    A conditional-count aggregate rather than ``pivot`` keeps the column set
    fixed without a distinct-values pass; '-' rows keep their month.
    """
    month = F.date_format("obs_date", "yyyy-MM").alias("month")
    aggs = [
        F.count_if(F.col("behavior") == F.lit(label)).cast("long").alias(col)
        for label, col in BEHAVIOR_COLUMNS.items()
    ]
    return labelled.groupBy("series_id", month).agg(*aggs)


def behavior_summary(labelled: DataFrame) -> DataFrame:
    """Exact median and mean of price, P/E and yield per (series_id, behavior).

    Groups are bounded by one series' history, so the exact ``median``
    aggregate (partial, mergeable) is used directly.
    """
    aggs = []
    for c in ("price", "pe", "dividend_yield"):
        aggs += [F.median(c).alias(f"{c}_median"), F.avg(c).alias(f"{c}_mean")]
    return labelled.groupBy("series_id", "behavior").agg(F.count(F.lit(1)).alias("days"), *aggs)


def insight_text(behavior, price_median, pe_median, dy_median):
    """One explanatory sentence per label from unrounded medians."""
    p = price_median.cast("long").cast("string")
    e = fixed(pe_median, 2)
    y = fixed(dy_median, 2)
    growth = F.concat(F.lit("📈 High Price ("), p, F.lit("), P/E ("), e, F.lit("), low Div Yield ("), y, F.lit(")"))
    defensive = F.concat(F.lit("🛡️ Lower Price ("), p, F.lit("), higher Div Yield ("), y, F.lit(")"))
    return (
        F.when(behavior == GROWTH_DOMINANT, growth)
        .when(behavior == DEFENSIVE_PLAY, defensive)
        .when(behavior == MIXED_SIGNAL, F.lit("❓ Conflicting metric movements."))
        .when(
            behavior == SPECULATIVE_CAUTION,
            F.lit("⚠️ Very High Price & P/E, Low Dividend Yield. Hot market risk."),
        )
        .when(behavior == UNCERTAIN_OUTLOOK, F.lit("🌪️ Market sentiment unclear."))
        .when(behavior == FIRST_ROW, F.lit(FIRST_ROW))
    )


def behavior_insights(summary: DataFrame) -> DataFrame:
    """Add ``insight`` to a behavior summary."""
    return summary.withColumn(
        "insight",
        insight_text(
            F.col("behavior"), F.col("price_median"), F.col("pe_median"), F.col("dividend_yield_median")
        ),
    )


def tag_valuation_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone``: the zone whose P/E and yield rectangle (inclusive) holds the row."""
    z = zones.select(
        F.col("zone"),
        F.col("pe_min").alias("_pe_min"),
        F.col("pe_max").alias("_pe_max"),
        F.col("dy_min").alias("_dy_min"),
        F.col("dy_max").alias("_dy_max"),
    )
    cond = (
        (F.col("pe") >= F.col("_pe_min"))
        & (F.col("pe") <= F.col("_pe_max"))
        & (F.col("dividend_yield") >= F.col("_dy_min"))
        & (F.col("dividend_yield") <= F.col("_dy_max"))
    )
    joined = band_join(df, z, cond, F.col("pe"), "_pe_min", "_pe_max", how="left")
    return joined.drop("_pe_min", "_pe_max", "_dy_min", "_dy_max")


def valuation_points(labelled: DataFrame) -> DataFrame:
    """Complete (price, P/E, yield) rows with their label, as doubles."""
    return labelled.select(
        "series_id",
        "obs_date",
        F.col("price").cast("double"),
        F.col("pe").cast("double"),
        F.col("dividend_yield").cast("double"),
        "behavior",
    ).dropna(subset=["price", "pe", "dividend_yield"])


def series_extent(df: DataFrame) -> DataFrame:
    """First and last date, lowest and highest price and row count per series."""
    return df.groupBy("series_id").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_quartiles(
    df: DataFrame, keys: list[str], cols: list[str], accuracy: int = 1_000, count_col: str | None = None
) -> DataFrame:
    """Approximate 25/50/75% values per group with mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a huge group costs no more memory than a small one.
    The returned value's rank is within ``n / accuracy`` of the exact rank.
    """
    aggs = [F.count(F.col(count_col) if count_col else F.lit(1)).alias("n")]
    for c in cols:
        aggs.append(F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"_{c}_q"))
    out = df.groupBy(*keys).agg(*aggs)
    sel = [*keys, "n"]
    for c in cols:
        sel += [F.col(f"_{c}_q")[i].alias(f"{c}_q{q}") for i, q in enumerate((25, 50, 75))]
    return out.select(*sel)


__all__ = [
    "BEHAVIORS",
    "annotated_history",
    "approx_quartiles",
    "behavior_frequency",
    "behavior_insights",
    "behavior_summary",
    "behavior_values",
    "classify_behavior",
    "insight_text",
    "monthly_behavior_matrix",
    "series_extent",
    "tag_valuation_zones",
    "valuation_points",
]
