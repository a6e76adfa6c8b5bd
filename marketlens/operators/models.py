"""Per-series regression: features, split, scaling, fits, predictions and scores.

Shapes (all keyed by ``series_id``):

* feature rows   - ``(series_id, obs_date, <features>, target)``
* predictions    - ``(model, series_id, obs_date, actual, predicted)``

Scaling statistics, normal equations and metrics are grouped aggregates,
so they are partial (map-side) and cost one pass.  The only per-series
Python is the 4 x 4 least-squares solve (one row per series) and the exact
k-nearest-neighbour search, which runs per series with NumPy inside
``applyInPandas``: a series is one daily history, bounded by its span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import round_half_even
from marketlens.operators.timeseries import moving_averages, rolling_volatility

VALUATION_FEATURES = ["pe", "dividend_yield", "pb"]
TECHNICAL_FEATURES = ["ma_short", "ma_long", "vol_short", "vol_long"]
SPLIT_SEED = 42
TEST_SHARE = 0.2
MIN_TECHNICAL_ROWS = 30
MIN_VALUATION_ROWS = 10


# --- features ------------------------------------------------------------------


def valuation_features(market: DataFrame) -> DataFrame:
    """Rows with price, P/E, yield and P/B all present: features and target = price."""
    usable = market.dropna(subset=["price", *VALUATION_FEATURES])
    return usable.select("series_id", "obs_date", *VALUATION_FEATURES, F.col("price").alias("target"), "price")


_TECHNICAL_VALUES = [*TECHNICAL_FEATURES, "price", "pe", "pb", "dividend_yield"]


def technical_candidates(market: DataFrame) -> DataFrame:
    """Rolling features on every market row, then rows with all features and values present."""
    return rolling_volatility(moving_averages(market)).dropna(subset=_TECHNICAL_VALUES)


def history_counts(market: DataFrame, minimum: int = MIN_TECHNICAL_ROWS) -> DataFrame:
    """Per series of ``market``: usable technical rows, 0 if there are none, and whether they reach ``minimum``."""
    rolled = rolling_volatility(moving_averages(market))
    usable = F.count_if(~F.array_contains(F.array(*[F.col(c).isNull() for c in _TECHNICAL_VALUES]), True))
    return rolled.groupBy("series_id").agg(usable.alias("n_usable")).withColumn("passes", F.col("n_usable") >= minimum)


def require_min_rows(rows: DataFrame, minimum: int) -> DataFrame:
    """Keep only series with at least ``minimum`` rows (window count, no extra exchange)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("series_id"))
    return rows.withColumn("_n", n).where(F.col("_n") >= minimum).drop("_n")


def technical_features(market: DataFrame, minimum: int = MIN_TECHNICAL_ROWS) -> DataFrame:
    """Technical feature rows of series with enough history; target = ln(1 + price)."""
    rows = require_min_rows(technical_candidates(market), minimum)
    return rows.select("series_id", "obs_date", *TECHNICAL_FEATURES, F.log1p("price").alias("target"), "price")


# --- split and scaling ----------------------------------------------------------


def split_key(seed: int = SPLIT_SEED) -> Column:
    """Hash of seed, series and date; the first rows of a series in its order are test rows."""
    return F.sha2(F.concat_ws("|", F.lit(str(seed)), F.col("series_id"), F.col("obs_date").cast("string")), 256)


def assign_split(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``: exactly ceil(share * n) rows of each series, chosen by a seeded hash.

    The choice depends neither on row order nor on partitioning nor on other
    series.
    """
    grp = Window.partitionBy("series_id")
    pos = F.row_number().over(grp.orderBy(split_key(seed), "obs_date"))
    n = F.count(F.lit(1)).over(grp)
    return rows.withColumn("is_test", pos <= F.ceil(n * F.lit(test_share)))


def standardize(rows: DataFrame, features: list[str], fit_on: Column | None = None, prefix: str = "z_") -> DataFrame:
    """Add z-scores of ``features`` from per-series mean and population deviation.

    Statistics come from the rows where ``fit_on`` holds (all rows when
    None); a zero deviation divides by 1.  Window aggregates over the series
    partitioning keep the rows in place, so no join back is needed.
    """
    grp = Window.partitionBy("series_id")
    out = rows
    for c in features:
        x = F.col(c) if fit_on is None else F.when(fit_on, F.col(c))
        mean = F.avg(x).over(grp)
        sd = F.stddev_pop(x).over(grp)
        out = out.withColumns({f"_m_{c}": mean, f"_s_{c}": F.when(sd == 0, F.lit(1.0)).otherwise(sd)})
        out = out.withColumn(f"{prefix}{c}", (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
    return out


def scaling_stats(rows: DataFrame, features: list[str], fit_on: Column | None = None) -> DataFrame:
    """Per series: mean and deviation (1 where 0) of each feature over the fitted rows."""
    aggs = []
    for c in features:
        x = F.col(c) if fit_on is None else F.when(fit_on, F.col(c))
        aggs += [F.avg(x).alias(f"_m_{c}"), F.stddev_pop(x).alias(f"_sd_{c}")]
    stats = rows.groupBy("series_id").agg(*aggs)
    return stats.select(
        "series_id",
        *[F.col(f"_m_{c}") for c in features],
        *[F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")).alias(f"_s_{c}") for c in features],
    )


def apply_scaling(rows: DataFrame, stats: DataFrame, features: list[str], prefix: str = "z_") -> DataFrame:
    j = rows.join(stats, "series_id")
    return j.withColumns({f"{prefix}{c}": (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}") for c in features})


# --- least squares ---------------------------------------------------------------


def _solve_normal_equations(batches):
    """Minimum-norm least-squares coefficients from per-series normal equations."""
    for pdf in batches:
        if pdf.empty:
            yield pd.DataFrame({"series_id": [], "coef": []})
            continue
        xtx = np.stack([np.asarray(m, dtype=float).reshape(-1) for m in pdf["xtx"]])
        xty = np.stack([np.asarray(v, dtype=float) for v in pdf["xty"]])
        k = xty.shape[1]
        coefs = []
        for a, b in zip(xtx.reshape(-1, k, k), xty):
            coefs.append(np.linalg.pinv(a, rcond=1e-10) @ b)
        yield pd.DataFrame({"series_id": pdf["series_id"].to_numpy(), "coef": [c.tolist() for c in coefs]})


def fit_linear(train: DataFrame, features: list[str], target: str = "target") -> DataFrame:
    """Per series OLS with intercept: ``(series_id, coef)`` with coef = [b0, b1, ...].

    The normal equations X'X and X'y are summed per series in one partial
    aggregate; each series' small system is then solved with a
    pseudo-inverse, so collinear features still give the unique fitted
    values.
    """
    xs = [F.lit(1.0)] + [F.col(c) for c in features]
    k = len(xs)
    xtx = F.array(*[F.sum(xs[i] * xs[j]) for i in range(k) for j in range(k)]).alias("xtx")
    xty = F.array(*[F.sum(xs[i] * F.col(target)) for i in range(k)]).alias("xty")
    moments = train.groupBy("series_id").agg(xtx, xty)
    return moments.mapInPandas(_solve_normal_equations, "series_id string, coef array<double>")


def linear_predict(rows: DataFrame, coefs: DataFrame, features: list[str], out: str = "predicted") -> DataFrame:
    j = rows.join(coefs, "series_id")
    pred = F.col("coef")[0]
    for i, c in enumerate(features, start=1):
        pred = pred + F.col("coef")[i] * F.col(c)
    return j.withColumn(out, pred).drop("coef")


# --- k nearest neighbours -----------------------------------------------------------


def spread_groups(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by ``key``, the series by default, into at least as many partitions as the cluster has cores.

    Grouped Python steps are CPU-bound on few bytes, so size-based
    partition coalescing would starve them of parallelism; an explicit
    partition count keeps one group per task spread over all executors.
    """
    spark = df.sparkSession
    # without a fallback, which Spark would check as if it were the setting, this gives Spark's own default
    setting = str(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(spark.sparkContext.defaultParallelism, int(setting) if setting.isdigit() else 0)
    return df.repartition(n, *(key or ["series_id"]))


def nearest_mean(xt: np.ndarray, yt: np.ndarray, xq: np.ndarray, k: int) -> np.ndarray:
    """Mean of ``yt`` over the k rows of ``xt`` nearest to each row of ``xq``.

    Exact Euclidean distances, in row blocks to bound memory.  Training rows
    are in date order, so among equal distances the earlier dates are taken;
    that tie repair only runs on rows where the k-th distance is shared.
    """
    kk = min(k, len(xt))
    preds = np.empty(len(xq))
    chunk = max(1, 2_000_000 // max(len(xt), 1))
    for s in range(0, len(xq), chunk):
        q = xq[s : s + chunk]
        d2 = (q[:, None, 0] - xt[None, :, 0]) ** 2
        for j in range(1, xt.shape[1]):
            d2 += (q[:, None, j] - xt[None, :, j]) ** 2
        kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1 : kk]
        within = d2 <= kth
        out = (within @ yt) / kk
        crowded = np.nonzero(within.sum(axis=1) > kk)[0]
        if crowded.size:
            sub, edge = d2[crowded], kth[crowded]
            closer, tied = sub < edge, sub == edge
            need = kk - closer.sum(axis=1, keepdims=True)
            chosen = closer | (tied & (np.cumsum(tied, axis=1) <= need))
            out[crowded] = (chosen @ yt) / kk
        preds[s : s + chunk] = out
    return preds


def _knn_group(k: int, features: list[str]):
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("obs_date", kind="stable")
        train = pdf[pdf["_role"] != 1]
        query = pdf[pdf["_role"] != 0]
        out = pd.DataFrame({"series_id": query["series_id"].to_numpy(), "obs_date": query["obs_date"].to_numpy()})
        if len(train) == 0 or len(query) == 0:
            out["predicted"] = np.nan
            return out
        xt = train[features].to_numpy(dtype=float)
        out["predicted"] = nearest_mean(xt, train["target"].to_numpy(dtype=float), query[features].to_numpy(dtype=float), k)
        return out

    return predict


def knn_predict(rows: DataFrame, features: list[str], k: int = 5, role: Column | None = None) -> DataFrame:
    """Mean target of the k nearest rows of the same series (Euclidean on ``features``).

    ``role`` marks rows 0 = neighbour only, 1 = query only, 2 = both (the
    in-sample case, a row being its own neighbour); equal distances go to
    the earlier date.  Runs per series with NumPy; memory is bounded by
    chunking the distance matrix.
    """
    role = F.lit(2) if role is None else role
    data = spread_groups(rows.select("series_id", "obs_date", *features, "target", role.cast("int").alias("_role")))
    return data.groupBy("series_id").applyInPandas(
        _knn_group(k, features), "series_id string, obs_date date, predicted double"
    )


# --- metrics and residual views ----------------------------------------------------


def regression_metrics(preds: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSE/SST per group (R^2 NULL below 2 rows)."""
    by = by or ["series_id", "model"]
    err = F.col("actual") - F.col("predicted")
    m = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - F.col("_sse") / F.col("_sst"))
    )
    return m.select(*by, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"))


def rank_by_rmse(metrics: DataFrame, out: str = "rank") -> DataFrame:
    w = Window.partitionBy("series_id").orderBy(F.asc_nulls_last("rmse"), "model")
    return metrics.withColumn(out, F.row_number().over(w))


def leaderboard(metrics: DataFrame, digits: int = 2, r2_digits: int | None = None) -> DataFrame:
    """Models ranked by unrounded RMSE, then metrics rounded half to even; R^2 to ``r2_digits`` if given."""
    ranked = rank_by_rmse(metrics)
    return ranked.select(
        "series_id",
        "model",
        "rank",
        *[round_half_even(F.col(c), digits).alias(c) for c in ("mae", "rmse")],
        round_half_even(F.col("r2"), digits if r2_digits is None else r2_digits).alias("r2"),
    )


def chosen_models(board: DataFrame, models: list[str]) -> DataFrame:
    """Leaderboard rows of the chosen models only, numbered in the order they were chosen."""
    order = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m), F.lit(i + 1))])
    picked = board.where(F.col("model").isin(models))
    return picked.withColumn("choice", F.element_at(order, F.col("model"))).orderBy("series_id", "choice")


def metrics_long(board: DataFrame) -> DataFrame:
    """Unpivot to one row per (series, model, metric)."""
    renamed = board.select("series_id", "model", F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R²"))
    return renamed.unpivot(["series_id", "model"], ["MAE", "RMSE", "R²"], "metric", "score")


def residuals(preds: DataFrame) -> DataFrame:
    return preds.withColumn("residual", F.col("actual") - F.col("predicted"))


def residual_histogram(res: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins over each group's residual range, empty bins included."""
    keys = ["series_id", "model"]
    grp = Window.partitionBy(*keys)
    r = res.withColumns({"_lo": F.min("residual").over(grp), "_hi": F.max("residual").over(grp)})
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("residual") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = r.withColumn("bin", b).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    ranges = r.groupBy(*keys).agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    w = (F.col("_hi") - F.col("_lo")) / bins
    grid = grid.withColumns({"bin_low": F.col("_lo") + (F.col("bin") - 1) * w, "bin_high": F.col("_lo") + F.col("bin") * w})
    out = grid.join(counts, [*keys, "bin"], "left").fillna(0, subset=["count"])
    return out.select(*keys, "bin", "bin_low", "bin_high", F.col("count").cast("long"))


def _kernel_sums(keys: list[str], points: int, groups: int = 10_000):
    """Add the kernels of a task's residuals up at every grid point: one row of sums per group, not one per residual."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}

        def flushed() -> pd.DataFrame:
            return pd.DataFrame([(*k, v) for k, v in sums.items()], columns=[*keys, "sums"])

        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False):
                lo, hi, width = rows[["_lo", "_hi", "_h"]].iloc[0]
                x = lo + np.arange(points) * (hi - lo) / (points - 1)
                apart = (x - rows["residual"].to_numpy()[:, None]) / width
                sums[key] = sums.get(key, 0.0) + np.exp(-0.5 * apart**2).sum(axis=0)
            if len(sums) > groups:
                yield flushed()
                sums.clear()
        if sums:
            yield flushed()

    return run


def residual_density(res: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian KDE of residuals on a grid over their range, scaled to histogram counts."""
    keys = ["series_id", "model"]
    stats = res.groupBy(*keys).agg(
        F.count("residual").alias("_n"),
        F.min("residual").alias("_lo"),
        F.max("residual").alias("_hi"),
        F.stddev_samp("residual").alias("_s"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    rows = res.where(F.col("residual").isNotNull()).select(*keys, "residual").join(stats, keys)
    parts = rows.select(*keys, "residual", "_lo", "_hi", "_h").mapInPandas(
        _kernel_sums(keys, points), "series_id string, model string, sums array<double>"
    )
    summed = parts.select(*keys, F.posexplode("sums").alias("j", "_sum")).groupBy(*keys, "j").agg(F.sum("_sum").alias("_sum"))
    out = summed.join(stats, keys)
    x = F.col("_lo") + F.col("j") * (F.col("_hi") - F.col("_lo")) / (points - 1)
    out = out.withColumn("density", F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(float(np.sqrt(2 * np.pi)))))
    scaled = F.col("density") * F.col("_n") * (F.col("_hi") - F.col("_lo")) / bins
    return out.select(*keys, F.col("j").cast("int"), x.alias("x"), "density", scaled.alias("scaled_count"))


def residual_sigma(res: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or ["series_id", "model"]
    return res.groupBy(*by).agg(F.stddev_pop("residual").alias("sigma"))
