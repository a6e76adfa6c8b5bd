"""Per-series time-series windows over market rows.

All functions take market rows ``(series_id, obs_date, price, pe, pb,
dividend_yield)`` and add columns computed over one window specification,
``partitionBy(series_id).orderBy(obs_date)``.  Expressions sharing that
specification run in a single sorted pass, and because ``market_rows`` is
already hash partitioned by ``series_id`` none of them adds an exchange.
A series is one daily history, so its size is bounded by its calendar span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import binary_direction, direction


def series_window():
    return Window.partitionBy("series_id").orderBy("obs_date")


def trailing_window(n: int):
    """The current row and the ``n - 1`` rows before it."""
    return series_window().rowsBetween(1 - n, Window.currentRow)


def row_deltas(df: DataFrame, cols: Sequence[str] = ("price", "pe", "pb", "dividend_yield")) -> DataFrame:
    """``<c>_delta`` = value minus the previous row's value (NULL on the first row)."""
    w = series_window()
    return df.withColumns({f"{c}_delta": F.col(c) - F.lag(c).over(w) for c in cols})


def movement_directions(df: DataFrame, cols: Sequence[str] = ("price", "pe", "dividend_yield")) -> DataFrame:
    """``<c>_dir`` = 'up' / 'down' / 'neutral' against the previous row."""
    w = series_window()
    return df.withColumns({f"{c}_dir": direction(F.col(c), F.lag(c).over(w)) for c in cols})


def trend_arrows(df: DataFrame, cols: Sequence[str] = ("pe", "dividend_yield")) -> DataFrame:
    """``<c>_arrow`` = '↑' if the change is positive, else '↓' (flat, missing, first row)."""
    w = series_window()
    return df.withColumns(
        {
            f"{c}_arrow": F.when(binary_direction(F.col(c), F.lag(c).over(w)) == "up", F.lit("↑")).otherwise(
                F.lit("↓")
            )
            for c in cols
        }
    )


def forward_fill(df: DataFrame, cols: Sequence[str] = ("pe", "dividend_yield"), suffix: str = "_filled") -> DataFrame:
    """Carry the last non-null value forward within each series (never backwards)."""
    w = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({f"{c}{suffix}": F.last(c, ignorenulls=True).over(w) for c in cols})


def _full_window(agg, n: int, col: str = "price"):
    """``agg`` over the trailing n rows, NULL unless all n rows exist and are non-null."""
    w = trailing_window(n)
    return F.when(F.count(F.col(col)).over(w) == n, agg(F.col(col)).over(w))


def moving_averages(df: DataFrame, short: int = 5, long: int = 10) -> DataFrame:
    """Trailing mean of price over ``short`` and ``long`` rows (rows, not days)."""
    return df.withColumns({"ma_short": _full_window(F.avg, short), "ma_long": _full_window(F.avg, long)})


def rolling_volatility(df: DataFrame, short: int = 5, long: int = 10) -> DataFrame:
    """Trailing sample standard deviation of the price level over ``short`` and ``long`` rows."""
    return df.withColumns(
        {"vol_short": _full_window(F.stddev_samp, short), "vol_long": _full_window(F.stddev_samp, long)}
    )


def latest_observation(df: DataFrame, cols: Sequence[str] = ("price", "pe", "pb", "dividend_yield")) -> DataFrame:
    """Each series' latest obs_date with that row's values (nulls kept).

    ``max_by`` over a struct is a partial aggregate, so a long series is
    reduced map-side before any exchange.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("obs_date"))
    return (
        df.groupBy("series_id")
        .agg(F.max("obs_date").alias("obs_date"), latest.alias("_v"))
        .select("series_id", "obs_date", *[F.col(f"_v.{c}").alias(c) for c in cols])
    )
