"""Worked examples and brute-force checks of the operators on small built inputs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import behavior as B
from marketlens.operators import bonds as Y
from marketlens.operators import forecast as FC
from marketlens.operators import models as M
from marketlens.operators import returns as R
from marketlens.operators import timeseries as T

D = dt.date
MARKET_SCHEMA = "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double"

# nine trading days of one series (with a missing P/E) and their expected labels
NINE_DAYS = [
    (D(2020, 3, 2), 100, 20, 1.5, "-", "Mixed Signal"),
    (D(2020, 3, 3), 101, 21, 1.4, "Growth Dominant", "Growth Dominant"),
    (D(2020, 3, 4), 102, 20, 1.5, "Speculative Caution", "Speculative Caution"),
    (D(2020, 3, 5), 101, 21, 1.4, "Uncertain Outlook", "Uncertain Outlook"),
    (D(2020, 3, 6), 100, 20, 1.5, "Defensive Play", "Defensive Play"),
    (D(2020, 3, 9), 101, 21, 1.5, "Mixed Signal", "Growth Dominant"),
    (D(2020, 3, 10), 101, 21, 1.5, "Mixed Signal", "Mixed Signal"),
    (D(2020, 3, 11), 100, None, 1.6, "Mixed Signal", "Defensive Play"),
    (D(2020, 3, 12), 101, 22, 1.7, "Mixed Signal", "Speculative Caution"),
]


@pytest.fixture(scope="module")
def nine(spark):
    rows = [("S", d, float(p), None if e is None else float(e), 3.0, y) for d, p, e, y, _, _ in NINE_DAYS]
    # a second series that must not influence the first
    rows += [("T", D(2020, 3, 1), 5.0, 1.0, 1.0, 1.0), ("T", D(2020, 3, 2), 6.0, 2.0, 1.0, 0.5)]
    return spark.createDataFrame(rows, MARKET_SCHEMA)


def by_date(df, col, series="S"):
    return {r["obs_date"]: r[col] for r in df.where(F.col("series_id") == series).collect()}


def test_strict_and_binary_labels(nine):
    strict = by_date(B.classify_behavior(nine, "strict"), "behavior")
    binary = by_date(B.classify_behavior(nine, "binary"), "behavior")
    for d, *_, s, b in NINE_DAYS:
        assert strict[d] == s and binary[d] == b


def test_rolling_windows_and_fill(nine):
    out = T.rolling_volatility(T.moving_averages(T.forward_fill(nine)))
    rows = sorted(out.where("series_id = 'S'").collect(), key=lambda r: r["obs_date"])
    assert [r["ma_short"] for r in rows[:4]] == [None] * 4
    assert rows[4]["ma_short"] == pytest.approx(100.8)
    assert rows[4]["vol_short"] == pytest.approx(0.836660, abs=1e-6)
    assert all(r["ma_long"] is None for r in rows)
    assert rows[7]["pe_filled"] == 21.0


def test_labels_ignore_later_filters(nine):
    full = by_date(B.classify_behavior(nine, "strict"), "behavior")
    assert full[D(2020, 3, 3)] == "Growth Dominant"


def test_label_counts_add_up(nine):
    freq = B.behavior_frequency(B.classify_behavior(nine, "strict")).where("series_id = 'S'")
    assert sum(r["days"] for r in freq.collect()) == 9


def test_holding_returns_examples(spark):
    # price, current price, days held -> return_pct, cagr_pct
    cases = [(100.0, 121.0, 730, 21.0, 10.0), (200.0, 100.0, 365, -50.0, -50.0), (100.0, 125.0, -365, 25.0, -20.0),
             (100.0, 121.0, 0, 21.0, None), (0.0, 121.0, 365, None, None)]
    as_of = D(2025, 1, 1)
    rows = [("S", as_of - dt.timedelta(days=days), p, cur, as_of) for p, cur, days, _, _ in cases]
    df = spark.createDataFrame(rows, "series_id string, obs_date date, price double, current_price double, as_of date")
    got = R.with_returns(df).collect()
    for r, (_, _, days, ret, cagr) in zip(got, cases):
        assert r["days"] == days
        assert (r["return_pct"] is None) == (ret is None) and (ret is None or r["return_pct"] == pytest.approx(ret))
        assert (r["cagr_pct"] is None) == (cagr is None) and (cagr is None or r["cagr_pct"] == pytest.approx(cagr))


def test_best_and_worst_positions(spark):
    rows = [("S", "-", "Mixed Signal", D(2020, 1, d), float(c)) for d, c in [(1, 5), (2, 9), (3, 1), (4, 9), (5, 3)]]
    rows.append(("S", "-", "Mixed Signal", D(2020, 1, 6), None))
    df = spark.createDataFrame(rows, "series_id string, event string, behavior string, obs_date date, cagr_pct double")
    best = sorted((r["position"], r["obs_date"].day) for r in R.best_entries(df).collect())
    worst = sorted((r["position"], r["obs_date"].day) for r in R.worst_entries(df).collect())
    assert best == [(1, 2), (2, 4), (3, 1)]
    assert worst == [(1, 1), (2, 5), (3, 3)]


# face 10000 trades: price, accrued, rate, frequency, settlement, maturity -> flows, last flow, yield
BONDS = [
    (10000.0, 0.0, 8.0, "Annual", D(2025, 1, 1), D(2030, 1, 1), 5, 10000.0, 6.597660),
    (10257.0, 0.0, 8.0, "Annual", D(2025, 6, 15), D(2030, 12, 31), 6, 10800.0, 7.453258),
    (8000.0, 0.0, 0.0, "Annual", D(2025, 1, 1), D(2030, 1, 1), 5, 10000.0, 4.563955),
    (10000.0, 0.0, 8.0, "Annual", D(2025, 1, 1), D(2026, 1, 1), 1, 10800.0, 8.0),
    (9500.0, 100.0, 8.0, "Semi-Annual", D(2025, 1, 15), D(2027, 6, 30), 5, 10400.0, 9.843811),
    (11000.0, 0.0, 1.0, "Annual", D(2025, 1, 1), D(2026, 7, 1), 2, 10100.0, -3.722572),
    (10000.0, 0.0, 12.0, "Monthly", D(2025, 1, 31), D(2025, 5, 15), 4, 10100.0, 12.0),
    (10000.0, 0.0, 8.0, "Annual", D(2025, 1, 1), D(2024, 1, 1), 1, 10800.0, 8.0),
    (0.0, 0.0, 8.0, "Annual", D(2025, 1, 1), D(2026, 1, 1), 1, 10800.0, None),
]


@pytest.fixture(scope="module")
def bonds(spark):
    rows = [(i, 10000.0, p, a, r, f, s, m) for i, (p, a, r, f, s, m, *_) in enumerate(BONDS)]
    return spark.createDataFrame(
        rows,
        "trade_id long, face_value double, price double, accrued_interest double, coupon_rate_pct double, "
        "frequency string, settlement_date date, maturity_date date",
    )


def test_bond_examples(bonds):
    out = {r["trade_id"]: r for r in Y.yield_to_maturity(Y.with_cashflows(bonds)).collect()}
    for i, (*_, n, last, ytm) in enumerate(BONDS):
        r = out[i]
        assert r["n_flows"] == n and r["final_cashflow"] == last
        assert (r["ytm_pct"] is None) == (ytm is None)
        if ytm is not None:
            assert r["ytm_pct"] == pytest.approx(ytm, abs=1e-6)


def test_final_coupon_and_month_end_schedule(bonds):
    out = {r["trade_id"]: r for r in Y.yield_to_maturity(Y.with_cashflows(bonds, True)).collect()}
    assert out[0]["final_cashflow"] == 10800.0 and out[0]["ytm_pct"] == pytest.approx(8.0, abs=1e-6)
    dates = [r["pay_date"] for r in Y.explode_cashflows(Y.with_cashflows(bonds)).where("trade_id = 6").orderBy("period_no").collect()]
    assert dates == [D(2025, 2, 28), D(2025, 3, 28), D(2025, 4, 28), D(2025, 5, 15)]


def test_schedule_matches_stepwise_rule(spark):
    """Closed-form schedule equals stepping month by month with a sticky clamp."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        s = D(2012, 1, 1) + dt.timedelta(days=int(rng.integers(0, 5000)))
        m = s + dt.timedelta(days=int(rng.integers(-100, 9000)))
        f = ["Annual", "Semi-Annual", "Quarterly", "Monthly"][i % 4]
        rows.append((i, 1000.0, 990.0, 0.0, 5.0, f, s, m))
    df = spark.createDataFrame(rows, "trade_id long, face_value double, price double, accrued_interest double, coupon_rate_pct double, frequency string, settlement_date date, maturity_date date")
    got = {}
    for r in Y.explode_cashflows(Y.with_cashflows(df)).collect():
        got.setdefault(r["trade_id"], []).append((r["period_no"], r["pay_date"]))

    def add_months(d, k):
        y, mo = divmod(d.month - 1 + k, 12)
        y, mo = d.year + y, mo + 1
        last = (D(y + mo // 12, mo % 12 + 1, 1) - dt.timedelta(days=1)).day
        return D(y, mo, min(d.day, last))

    for i, _, _, _, _, f, s, m in rows:
        step = 12 // {"Annual": 1, "Semi-Annual": 2, "Quarterly": 4, "Monthly": 12}[f]
        dates, d = [], add_months(s, step)
        while d < m:
            dates.append(d)
            d = add_months(d, step)
        dates.append(m)
        assert [d for _, d in sorted(got[i])] == dates


def test_repricing_returns_dirty_price(bonds):
    priced = Y.price_at_yield(Y.yield_to_maturity(Y.with_cashflows(bonds)), F.col("ytm_pct"))
    for r in priced.where("ytm_pct is not null").collect():
        assert abs(r["model_price"] - (r["price"] + r["accrued_interest"])) < 1e-6


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("S", "m", float(a), float(p)) for a, p in [(1, 1), (2, 2), (3, 3), (4, 6)]], "series_id string, model string, actual double, predicted double")
    r = M.regression_metrics(df).first()
    assert (r["mae"], r["rmse"], r["r2"]) == (pytest.approx(0.5), pytest.approx(1.0), pytest.approx(0.2))


def test_leaderboard_ranks_and_chosen_order(spark):
    rows = [("S", "knn", 3, 1.0, 2.0, 0.5), ("S", "linear", 3, 1.0, 2.0, 0.125), ("S", "tree", 3, 0.5, 1.5, 0.9)]
    metrics = spark.createDataFrame(rows, "series_id string, model string, n long, mae double, rmse double, r2 double")
    board = {r["model"]: (r["rank"], r["r2"]) for r in M.leaderboard(metrics).collect()}
    assert board == {"tree": (1, 0.9), "knn": (2, 0.5), "linear": (3, 0.12)}
    chosen = [r["model"] for r in M.chosen_models(M.leaderboard(metrics), ["linear", "tree"]).collect()]
    assert chosen == ["linear", "tree"]


def test_standardize_and_split_sizes(spark):
    df = spark.createDataFrame([("S", D(2020, 1, i), float(i)) for i in (1, 2, 3)], "series_id string, obs_date date, x double")
    z = sorted(r["z_x"] for r in M.standardize(df, ["x"]).collect())
    assert z == [pytest.approx(-1.224745, abs=1e-6), pytest.approx(0.0), pytest.approx(1.224745, abs=1e-6)]
    rows = spark.createDataFrame([("S", D(2020, 1, 1) + dt.timedelta(days=i)) for i in range(31)], "series_id string, obs_date date")
    split = M.assign_split(rows)
    assert split.where("is_test").count() == 7
    again = M.assign_split(rows.repartition(5))
    assert sorted(r["obs_date"] for r in split.where("is_test").collect()) == sorted(r["obs_date"] for r in again.where("is_test").collect())


def test_min_history(spark):
    def series(n):
        return spark.createDataFrame(
            [("S", D(2020, 1, 1) + dt.timedelta(days=i), 100.0 + i, 10.0, 2.0, 1.0) for i in range(n)], MARKET_SCHEMA
        )

    assert M.history_counts(series(39)).first()["n_usable"] == 30
    assert M.history_counts(series(39)).first()["passes"]
    assert not M.history_counts(series(38)).first()["passes"]


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 3))
    x[:, 2] = 2 * x[:, 0]  # collinear column: fitted values are still unique
    y = 3 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=60)
    rows = [("S", D(2020, 1, 1) + dt.timedelta(days=i), *map(float, x[i]), float(y[i])) for i in range(60)]
    df = spark.createDataFrame(rows, "series_id string, obs_date date, a double, b double, c double, target double")
    got = M.linear_predict(df, M.fit_linear(df, ["a", "b", "c"]), ["a", "b", "c"]).orderBy("obs_date").toPandas()
    design = np.c_[np.ones(60), x]
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(got["predicted"].to_numpy(), expected, atol=1e-8)
    assert abs((got["target"] - got["predicted"]).sum()) < 1e-8


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 4, size=(80, 2)).astype(float)  # many equal distances
    y = rng.normal(size=80)
    rows = [("S", D(2020, 1, 1) + dt.timedelta(days=i), float(x[i, 0]), float(x[i, 1]), float(y[i])) for i in range(80)]
    df = spark.createDataFrame(rows, "series_id string, obs_date date, a double, b double, target double")
    got = M.knn_predict(df, ["a", "b"]).orderBy("obs_date").toPandas()["predicted"].to_numpy()
    expected = []
    for i in range(80):
        d = ((x - x[i]) ** 2).sum(axis=1)
        order = sorted(range(80), key=lambda j: (d[j], j))[:5]
        expected.append(y[order].mean())
    assert np.allclose(got, expected)


def test_drift_and_noise_scenarios(spark):
    last = spark.createDataFrame([("S", D(2020, 1, 1), 20.0, 1.5, 3.0)], "series_id string, obs_date date, pe double, dividend_yield double, pb double")
    step6 = FC.drift_scenario(last, 7).where("step = 6").first()
    assert (step6["pe"], step6["dividend_yield"], step6["pb"]) == (pytest.approx(20.6), pytest.approx(1.44), pytest.approx(3.3))
    assert step6["date"] == D(2020, 1, 8)
    many = spark.range(400).select(F.col("id").cast("string").alias("series_id"), F.lit(D(2020, 1, 1)).alias("obs_date"), F.lit(1.0).alias("f"))
    z = np.array([r["f"] - 1.0 for r in FC.noise_scenario(many, 7, ["f"]).collect()]) / 0.02
    assert abs(z.mean()) < 0.06 and abs(z.std() - 1.0) < 0.1
    again = np.array([r["f"] - 1.0 for r in FC.noise_scenario(many.repartition(3), 7, ["f"]).orderBy("series_id", "step").collect()])
    first = np.array([r["f"] - 1.0 for r in FC.noise_scenario(many, 7, ["f"]).orderBy("series_id", "step").collect()])
    assert np.array_equal(again, first)


def test_insight_and_narrative_text(spark):
    s = spark.createDataFrame([("S", "Growth Dominant", 1234.9, 20.125, 1.005), ("S", "Defensive Play", 99.5, 1.0, 2.675)], "series_id string, behavior string, price_median double, pe_median double, dividend_yield_median double")
    got = {r["behavior"]: r["insight"] for r in B.behavior_insights(s).collect()}
    assert got["Growth Dominant"] == f"📈 High Price (1234), P/E ({20.125:.2f}), low Div Yield ({1.005:.2f})"
    assert got["Defensive Play"] == f"🛡️ Lower Price (99), higher Div Yield ({2.675:.2f})"


def test_rupee_text(spark):
    df = spark.createDataFrame([(10800.0, -1234.5), (2.5, 1e6)], "cashflow double, cumulative double")
    got = [(r["cashflow_text"], r["cumulative_text"]) for r in Y.cashflow_report(df).collect()]
    assert got == [("₹10,800", "₹-1,234"), ("₹2", "₹1,000,000")]

