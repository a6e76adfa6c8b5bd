"""Scenario inputs over the next H calendar days and forecasts with residual bands.

Scenarios are generated on Spark for every series at once: each series'
latest usable row is expanded over ``step = 0 .. H-1`` with ``explode``.
Noise draws are hashed from (seed, series, step, feature) and turned into
normal deviates with the Box-Muller transform, so a scenario repeats
exactly for a seed whatever the partitioning, and every model scores the
same scenario.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Daily drift of the valuation ratios in the drift scenario.
DRIFT = {"pe": 0.1, "dividend_yield": -0.01, "pb": 0.05}
HORIZONS = (7, 15, 30)
Z_95 = 1.96


def latest_rows(rows: DataFrame) -> DataFrame:
    """Each series' latest row (by obs_date) with all its columns, as a partial aggregate."""
    cols = [c for c in rows.columns if c != "series_id"]
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("obs_date"))
    return rows.groupBy("series_id").agg(last.alias("_last")).select("series_id", *[F.col(f"_last.{c}").alias(c) for c in cols])


def future_calendar(latest: DataFrame, horizon: int) -> DataFrame:
    """Steps 0..H-1 after each series' last date: date = last date + step + 1 (weekends included)."""
    if horizon <= 0:
        raise ValueError("horizon must be positive")
    steps = latest.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    return steps.withColumn("date", F.date_add(F.col("obs_date"), F.col("step") + 1))


def drift_scenario(latest: DataFrame, horizon: int, drift: dict[str, float] | None = None) -> DataFrame:
    """Last ratios drifted linearly per step (step 0 unchanged, nothing clamped)."""
    drift = drift or DRIFT
    cal = future_calendar(latest, horizon)
    return cal.withColumns({c: F.col(c) + F.col("step") * F.lit(d) for c, d in drift.items()})


def _uniform(seed: int, *parts: Column) -> Column:
    """Uniform (0, 1) from a 64-bit hash of the seed and parts (53 random bits)."""
    h = F.xxhash64(F.lit(seed), *parts)
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def standard_normal(seed: int, *parts: Column) -> Column:
    """N(0, 1) draw determined by (seed, parts), via Box-Muller on two hashed uniforms."""
    u1 = _uniform(seed, F.lit(1), *parts)
    u2 = _uniform(seed, F.lit(2), *parts)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def noise_scenario(latest: DataFrame, horizon: int, features: list[str], strength: float = 0.02, seed: int = 42) -> DataFrame:
    """Each feature = last value x (1 + strength * z), z independent per (series, step, feature)."""
    cal = future_calendar(latest, horizon)
    return cal.withColumns(
        {
            c: F.col(c) * (1.0 + strength * standard_normal(seed, F.col("series_id"), F.col("step"), F.lit(c)))
            for c in features
        }
    )


def with_band(df: DataFrame, log_space: bool = False) -> DataFrame:
    """Add lower / upper = prediction -/+ 1.96 sigma; in log space map back with expm1."""
    p, s = F.col("predicted"), F.col("sigma")
    if log_space:
        return df.withColumns(
            {"lower": F.expm1(p - Z_95 * s), "upper": F.expm1(p + Z_95 * s), "predicted": F.expm1(p)}
        )
    return df.withColumns({"lower": p - Z_95 * s, "upper": p + Z_95 * s})


def forecast_path(forecasts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prepend each (series, model) forecast with its last actual point as step -1."""
    anchor_rows = anchors.select(
        "series_id",
        "model",
        F.lit(-1).alias("step"),
        F.col("obs_date").alias("date"),
        F.col("price").alias("predicted"),
        *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper", "sigma")],
    )
    cols = ["series_id", "model", "step", "date", "predicted", "lower", "upper", "sigma"]
    return anchor_rows.unionByName(forecasts.select(*cols))
