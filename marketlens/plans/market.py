"""End-to-end market jobs over a folder of parquet tables.

Each job takes ``(spark, data_dir)``, reads ``index_daily`` (and the small
calendar, zone and quote tables where needed) from ``data_dir`` and returns
a DataFrame; nothing is collected.  The daily feed is deduplicated and
partitioned by series once (``market_rows``), and every window, aggregate
and join below is keyed by ``series_id`` so it reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import behavior as B
from marketlens.operators import events as E
from marketlens.operators import returns as R
from marketlens.operators import timeseries as T
from marketlens.operators.impacts import event_impacts
from marketlens.operators.quantiles import exact_median
from marketlens.sources.storage import checkpointed
from marketlens.sources.tables import (
    MARKET_VALUES,
    load_event_windows,
    load_market,
    load_quotes,
    load_zones,
)

# value columns the behavior labels read (P/B plays no part in them)
LABEL_VALUES = ["price", "pe", "dividend_yield"]

ENTRY_COLUMNS = ["series_id", "event", "behavior", "obs_date", "price", "current_price", "days", "return_pct", "cagr_pct"]


def strict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market rows with the strict behavior label, on each series' full history."""
    return B.classify_behavior(load_market(spark, data_dir, values=LABEL_VALUES), "strict")


# --- time-series windows -------------------------------------------------


def row_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of price, P/E, P/B and dividend yield."""
    out = T.row_deltas(load_market(spark, data_dir))
    return out.select("series_id", "obs_date", *[f"{c}_delta" for c in ("price", "pe", "pb", "dividend_yield")])


def movement_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up / down / neutral move of price, P/E and dividend yield against the previous day."""
    out = T.movement_directions(load_market(spark, data_dir, values=LABEL_VALUES))
    return out.select("series_id", "obs_date", "price_dir", "pe_dir", "dividend_yield_dir")


def trend_arrows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrow for the day-over-day change of P/E and dividend yield."""
    out = T.trend_arrows(load_market(spark, data_dir, values=["pe", "dividend_yield"]))
    return out.select("series_id", "obs_date", "pe_arrow", "dividend_yield_arrow")


def forward_fill_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """P/E and dividend yield carried forward over gaps within each series."""
    out = T.forward_fill(load_market(spark, data_dir, values=["pe", "dividend_yield"]))
    return out.select("series_id", "obs_date", "pe_filled", "dividend_yield_filled")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 10-row mean of price."""
    return T.moving_averages(load_market(spark, data_dir, values=["price"])).select("series_id", "obs_date", "ma_short", "ma_long")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 10-row sample deviation of the price level."""
    out = T.rolling_volatility(load_market(spark, data_dir, values=["price"]))
    return out.select("series_id", "obs_date", "vol_short", "vol_long")


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last trading day and that day's values."""
    return T.latest_observation(load_market(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Market rows with every chosen value column present (default: all four)."""
    return load_market(spark, data_dir).dropna(subset=list(cols or MARKET_VALUES))


# --- behavior ------------------------------------------------------------


def behavior_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict behavior label per series and day."""
    return strict_labels(spark, data_dir).select("series_id", "obs_date", "behavior")


def behavior_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary behavior label (flat or missing moves count as down) per series and day."""
    out = B.classify_behavior(load_market(spark, data_dir, values=LABEL_VALUES), "binary")
    return out.select("series_id", "obs_date", "behavior")


def annotated_history(spark: SparkSession, data_dir: str, fill: bool = False) -> DataFrame:
    """Price history with ratios, trend arrows and the binary label."""
    return B.annotated_history(load_market(spark, data_dir, values=LABEL_VALUES), fill=fill)


def behavior_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels each series shows."""
    return B.behavior_values(strict_labels(spark, data_dir))


def behavior_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per label per series, most frequent first."""
    return B.behavior_frequency(strict_labels(spark, data_dir))


def monthly_behavior_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, zero-filled counts of the five labels."""
    return B.monthly_behavior_matrix(strict_labels(spark, data_dir))


def behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians and means of price, P/E and yield per series and label."""
    return B.behavior_summary(strict_labels(spark, data_dir)).drop("days")


def behavior_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight sentence per series and label."""
    summary = B.behavior_summary(strict_labels(spark, data_dir))
    return B.behavior_insights(summary).select("series_id", "behavior", "insight")


def market_behavior_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and label: day count, medians, means and the insight sentence."""
    return B.behavior_insights(B.behavior_summary(strict_labels(spark, data_dir))).select(
        "series_id",
        "behavior",
        "days",
        "price_median",
        "price_mean",
        "pe_median",
        "pe_mean",
        "dividend_yield_median",
        "dividend_yield_mean",
        "insight",
    )


def approx_behavior_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of price, P/E and yield per series and label."""
    return B.approx_quartiles(strict_labels(spark, data_dir), ["series_id", "behavior"], ["price", "pe", "dividend_yield"])


def valuation_zone_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation zone of each day's P/E and dividend yield."""
    market = load_market(spark, data_dir, values=["pe", "dividend_yield"])
    return B.tag_valuation_zones(market, load_zones(spark, data_dir))


def zone_behavior_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per valuation zone and behavior label in each series."""
    tagged = B.tag_valuation_zones(strict_labels(spark, data_dir), load_zones(spark, data_dir))
    return tagged.groupBy("series_id", "zone", "behavior").agg(F.count(F.lit(1)).alias("days"))


def valuation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete price / P/E / yield points with their label."""
    return B.valuation_points(strict_labels(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date span, price range and row count per series."""
    return B.series_extent(load_market(spark, data_dir, values=["price"]))


# --- events --------------------------------------------------------------


def event_window_rows(spark: SparkSession, data_dir: str, calendar: str = E.DEFAULT_CALENDAR) -> DataFrame:
    """Market rows inside each event of a calendar, plus the whole history as '-'."""
    rows = E.rows_by_event(load_market(spark, data_dir), load_event_windows(spark, data_dir), calendar)
    return rows.select("event", "series_id", "obs_date", *MARKET_VALUES)


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covering event of each day under every calendar."""
    market = load_market(spark, data_dir, values=[])
    return E.tag_events(market, load_event_windows(spark, data_dir)).select("series_id", "obs_date", "calendar", "event")


def event_behavior_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label among a series' days inside each event of every calendar."""
    from pyspark.sql import Window

    labelled = strict_labels(spark, data_dir).select("series_id", "obs_date", "behavior")
    tagged = E.tag_events(labelled, load_event_windows(spark, data_dir)).where(F.col("event").isNotNull())
    counts = tagged.groupBy("series_id", "calendar", "event", "behavior").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("series_id", "calendar", "event"))
    return counts.withColumn("share", F.col("days") / total)


def monthly_event_behavior_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly label counts tagged with the month-based calendar's event."""
    monthly = B.monthly_behavior_matrix(strict_labels(spark, data_dir))
    tagged = E.tag_month_events(monthly, load_event_windows(spark, data_dir), "monthly")
    return tagged.select(
        "series_id",
        "month",
        "event",
        "growth_dominant",
        "speculative_caution",
        "uncertain_outlook",
        "defensive_play",
        "mixed_signal",
    )


def behavior_event_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each label inside each event (and the whole history)."""
    entries = R.behavior_entries(strict_labels(spark, data_dir), load_event_windows(spark, data_dir))
    return entries.select("series_id", "event", "obs_date", "behavior", "price")


# --- returns -------------------------------------------------------------


def _valued_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = strict_labels(spark, data_dir).select("series_id", "obs_date", "price", "behavior")
    valued = R.holding_returns(labelled, load_quotes(spark, data_dir))
    return R.behavior_entries(valued, load_event_windows(spark, data_dir))


def holding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and CAGR of buying each series on each day, valued at its quote."""
    market = load_market(spark, data_dir, values=["price"])
    out = R.holding_returns(market, load_quotes(spark, data_dir))
    return out.select("series_id", "obs_date", "price", "current_price", "as_of", "days", "return_pct", "cagr_pct")


def behavior_return_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked returns of every entry for every series, label and event."""
    return R.rank_entries(_valued_entries(spark, data_dir)).select(*ENTRY_COLUMNS, "rank")


def best_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three entries by CAGR per series, label and event."""
    out = R.best_entries(_valued_entries(spark, data_dir))
    return out.select("series_id", "event", "behavior", "position", *ENTRY_COLUMNS[3:])


def worst_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom three entries by CAGR per series, label and event, in descending order."""
    out = R.worst_entries(_valued_entries(spark, data_dir))
    return out.select("series_id", "event", "behavior", "position", *ENTRY_COLUMNS[3:])


def return_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline return figures per series, label and event."""
    return R.return_kpis(_valued_entries(spark, data_dir)).select(
        "series_id",
        "event",
        "behavior",
        "max_cagr_pct",
        "min_cagr_pct",
        "best_return_pct",
        "worst_return_pct",
        "avg_days",
        "avg_days_int",
        "avg_years",
        "n_entries",
    )


def return_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-language sentence per series, label and event."""
    kpis = R.return_kpis(_valued_entries(spark, data_dir))
    return R.return_narratives(kpis).select("series_id", "event", "behavior", "narrative")


def panel_behavior_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled over all series: entries, series, median CAGR, mean return, positive share.

    Pooled (event, behavior) groups span the whole panel, so the median uses
    the bracketed exact median rather than a one-task percentile.
    """
    # the narrow entry projection feeds the pooled statistics and the median
    entries = _valued_entries(spark, data_dir).select("event", "behavior", "series_id", "return_pct", "cagr_pct")
    entries = checkpointed(entries)
    keys = ["event", "behavior"]
    stats = entries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("series_id").alias("n_series"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.try_divide(F.count_if(F.col("cagr_pct") > 0), F.count("cagr_pct")).alias("positive_share"),
    )
    med = exact_median(entries, keys, "cagr_pct", out="median_cagr_pct")
    return stats.join(med, keys, "left").select(
        "event", "behavior", "n_entries", "n_series", "median_cagr_pct", "mean_return_pct", "positive_share"
    )


def event_impact_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hard each event of every calendar hit each series, and how long its price took to come back."""
    return event_impacts(load_market(spark, data_dir, values=["price"]), load_event_windows(spark, data_dir))


def zone_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What indexes returned over one, three and five years after days in each valuation zone, '*' being all days."""
    tagged = B.tag_valuation_zones(load_market(spark, data_dir, values=LABEL_VALUES), load_zones(spark, data_dir))
    found = R.forward_returns(tagged)
    found = checkpointed(found.withColumn("zone", F.explode(F.array("zone", F.lit("*")))))
    keys = ["zone", "horizon_years"]
    stats = found.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct("series_id").alias("n_series"),
        F.avg("cagr_pct").alias("mean_cagr_pct"),
        F.avg(F.col("lost").cast("double")).alias("loss_share"),
    )
    medians = exact_median(found, keys, "cagr_pct", out="median_cagr_pct")
    return stats.join(medians, keys).select(*keys, "n_days", "n_series", "median_cagr_pct", "mean_cagr_pct", "loss_share")
