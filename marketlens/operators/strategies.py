"""Holding an index only over the steps that begin on a day with a given label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import BEHAVIORS, FIRST_ROW
from marketlens.functions.numeric import finite_or_null
from marketlens.operators.timeseries import series_window


def _percent(growth_log: Column) -> Column:
    return F.expm1(F.coalesce(growth_log, F.lit(0.0))) * 100.0


def label_strategies(labelled: DataFrame) -> DataFrame:
    """What each label of ``labelled(series_id, obs_date, price, behavior)`` would have earned, a row for each.

    A step leads from a row with a price above 0 to the next such row of the
    series, and belongs to the label of the row that it leaves.  The strategy of
    a label holds the index over its steps and nothing in between.  Growth is
    added up in logarithms, so its running value and peak need one pass over a
    series.  ``max_drawdown_pct`` is the largest fall from an earlier value, the
    start included.  Series without a step have no rows.
    """
    priced = labelled.where(F.col("price") > 0).select("series_id", "obs_date", "price", "behavior")
    following = F.lead(F.struct("obs_date", "price")).over(series_window()).alias("next")
    steps = priced.select("*", following).where(F.col("next").isNotNull())
    steps = steps.select(
        "series_id",
        "obs_date",
        "behavior",
        F.datediff("next.obs_date", "obs_date").alias("days"),
        (F.log("next.price") - F.log("price")).alias("growth"),
    )
    # Rows are already gathered by series, which both windows accept.
    so_far = Window.partitionBy("series_id", "behavior").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = steps.withColumn("value", F.sum("growth").over(so_far))
    valued = valued.withColumn("fall", F.greatest(F.lit(0.0), F.max("value").over(so_far)) - F.col("value"))

    def summary(label: str) -> Column:
        """Totals over the steps of one label."""
        own = lambda c: F.when(F.col("behavior") == label, F.col(c))
        return F.struct(
            F.lit(label).alias("behavior"),
            F.count(own("days")).alias("n_steps"),
            F.coalesce(F.sum(own("days")), F.lit(0)).alias("days_held"),
            F.sum(own("growth")).alias("growth"),
            F.coalesce(F.max(own("fall")), F.lit(0.0)).alias("fall"),
        )

    totals = valued.groupBy("series_id").agg(
        _percent(F.sum("growth")).alias("buy_hold_return_pct"), F.array(*[summary(b) for b in [*BEHAVIORS, FIRST_ROW]]).alias("labels")
    )
    rows = totals.select("series_id", "buy_hold_return_pct", F.inline("labels"))
    a_year = F.expm1(F.try_divide(F.col("growth") * 365.0, F.col("days_held"))) * 100.0
    return rows.select(
        "series_id",
        "behavior",
        "n_steps",
        "days_held",
        _percent(F.col("growth")).alias("return_pct"),
        finite_or_null(a_year).alias("cagr_pct"),
        (-F.expm1(-F.col("fall")) * 100.0 + 0.0).alias("max_drawdown_pct"),
        "buy_hold_return_pct",
    )
