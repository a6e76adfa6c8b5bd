"""Views of predictions and residuals, worked out by hand or in plain Python; all figures are made up."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast as FC
from marketlens.operators import models as M

D = dt.date
PREDICTIONS = "series_id string, model string, obs_date date, actual double, predicted double"


@pytest.fixture(scope="module")
def residuals(spark):
    rng = np.random.default_rng(8)
    rows = [("A", m, D(2020, 1, 1) + dt.timedelta(days=i), 100.0, 100.0 - r) for m in ("linear", "knn") for i, r in enumerate(rng.normal(size=60).tolist())]
    rows += [("B", "linear", D(2020, 1, i), 10.0, 9.0) for i in (1, 2, 3)] + [("C", "knn", D(2020, 1, 1), 5.0, 7.5)]
    return M.residuals(spark.createDataFrame(rows, PREDICTIONS).repartition(5)).cache()


def _groups(residuals):
    groups = {}
    for r in residuals.collect():
        assert r.residual == r.actual - r.predicted
        groups.setdefault((r.series_id, r.model), []).append(r.residual)
    return groups


def test_density_is_the_sum_of_all_kernels(residuals):
    found = {(r.series_id, r.model, r.j): r for r in M.residual_density(residuals).collect()}
    groups = {k: np.array(v) for k, v in _groups(residuals).items() if np.ptp(v) > 0}
    assert set(found) == {(*k, j) for k in groups for j in range(200)} and len(groups) == 2
    for key, r in groups.items():
        n, lo, hi = len(r), r.min(), r.max()
        h = r.std(ddof=1) * n**-0.2
        for j in (0, 57, 199):
            x = lo + j * (hi - lo) / 199
            density = np.exp(-((x - r) ** 2) / (2 * h * h)).sum() / (n * h * math.sqrt(2 * math.pi))
            row = found[*key, j]
            assert (row.x, row.density, row.scaled_count) == pytest.approx((x, density, density * n * (hi - lo) / 30))


def test_histogram_counts_every_residual_once(residuals):
    found = M.residual_histogram(residuals, bins=4).orderBy("bin").collect()
    for key, r in _groups(residuals).items():
        rows = [x for x in found if (x.series_id, x.model) == key]
        assert [x.bin for x in rows] == [1, 2, 3, 4]
        expected = np.histogram(r, bins=4)[0].tolist() if np.ptp(r) > 0 else [len(r), 0, 0, 0]
        assert [x["count"] for x in rows] == expected


def test_deviation_of_residuals(residuals):
    found = {(r.series_id, r.model): r.sigma for r in M.residual_sigma(residuals).collect()}
    assert found == pytest.approx({k: np.std(v) for k, v in _groups(residuals).items()}, abs=1e-12)


def test_metrics_by_name(spark):
    board = spark.createDataFrame([("A", "knn", 1, 2.5, 3.5, 0.75)], "series_id string, model string, rank int, mae double, rmse double, r2 double")
    found = {r.metric: r.score for r in M.metrics_long(board).collect()}
    assert found == {"MAE": 2.5, "RMSE": 3.5, "R²": 0.75}


def test_leaderboard_rounds_r2_on_request(spark):
    metrics = spark.createDataFrame([("A", "x", 1.005, 2.125, 0.98765), ("A", "y", 1.0, 2.12, 0.5)], "series_id string, model string, mae double, rmse double, r2 double")
    found = {r.model: (r["rank"], r.rmse, r.r2) for r in M.leaderboard(metrics, r2_digits=4).collect()}
    assert found == {"y": (1, 2.12, 0.5), "x": (2, 2.12, 0.9876)}  # 9876.5 is rounded to even


def test_bands_in_price_and_log_units(spark):
    row = spark.createDataFrame([(2.0, 0.5)], "predicted double, sigma double")
    plain, logs = FC.with_band(row).first(), FC.with_band(row, log_space=True).first()
    assert (plain.predicted, plain.lower, plain.upper) == pytest.approx((2.0, 1.02, 2.98))
    assert (logs.predicted, logs.lower, logs.upper) == pytest.approx((math.e**2 - 1, math.e**1.02 - 1, math.e**2.98 - 1))


def test_path_leads_from_the_last_price(spark):
    forecast = spark.createDataFrame([("A", "knn", 0, D(2020, 1, 3), 5.0, 4.0, 6.0, 0.5)], "series_id string, model string, step int, date date, predicted double, lower double, upper double, sigma double")
    last = spark.createDataFrame([("A", "knn", D(2020, 1, 2), 4.5)], "series_id string, model string, obs_date date, price double")
    found = [tuple(r)[2:] for r in FC.forecast_path(forecast, last).orderBy("step").collect()]
    assert found == [(-1, D(2020, 1, 2), 4.5, None, None, None), (0, D(2020, 1, 3), 5.0, 4.0, 6.0, 0.5)]


def test_technical_features_need_thirty_rows_and_log_the_price(spark):
    rows = [(s, D(2020, 1, 1) + dt.timedelta(days=i), 100.0 + i % 7, 10.0, 2.0, 1.0) for s, n in (("A", 39), ("B", 38)) for i in range(n)]
    market = spark.createDataFrame(rows, "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double")
    found = M.technical_features(market).collect()
    assert len(found) == 30 and {r.series_id for r in found} == {"A"}
    assert all(r.target == pytest.approx(math.log(1 + r.price)) for r in found)
    assert M.technical_features(market).where(F.col("vol_long").isNull()).count() == 0
