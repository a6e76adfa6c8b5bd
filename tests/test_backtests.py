"""Backtests of forecasts and of behavior labels; all prices here are made up for the tests."""

import datetime as dt
import math

import pytest
from marketlens.operators.strategies import label_strategies
from marketlens.plans import models

D = dt.date
MODELS = models.VALUATION_MODELS


@pytest.fixture(scope="module")
def market(spark):
    """Two series of a row every ninth day, with gaps in the values."""
    rows = []
    for s in ("A", "B"):
        for i in range(110):
            day = D(2019, 2, 1) + dt.timedelta(days=9 * i)
            price = None if i % 23 == 5 else 100 + 10 * math.sin(i / 5) + i * (0.3 if s == "A" else -0.1)
            rows.append((s, day, price, 20 + math.sin(i / 3), 3 + i % 7 / 10, None if i % 31 == 7 else 1 + math.cos(i / 4)))
    return spark.createDataFrame(rows, "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double").cache()


def test_strategy_of_a_label_by_hand(spark):
    rows = [
        ("S", 1, 100.0, "-"), ("S", 2, 110.0, "Mixed Signal"), ("S", 4, None, "Mixed Signal"), ("S", 5, 55.0, "Defensive Play"),
        ("S", 6, 66.0, "Mixed Signal"), ("S", 8, 33.0, "Mixed Signal"), ("S", 9, 99.0, "Growth Dominant"), ("T", 1, 5.0, "-"),
    ]
    table = spark.createDataFrame([(s, D(2020, 1, d), p, b) for s, d, p, b in rows], "series_id string, obs_date date, price double, behavior string")
    found = {r.behavior: r for r in label_strategies(table).collect()}
    assert len(found) == 6 and {r.series_id for r in found.values()} == {"S"}
    mixed = found["Mixed Signal"]  # 110 to 55, 66 to 33 and 33 to 99: worth 0.5, 0.25 and 0.75 of the start
    assert (mixed.n_steps, mixed.days_held) == (3, 6)
    assert (mixed.return_pct, mixed.max_drawdown_pct) == (pytest.approx(-25.0), pytest.approx(75.0))
    assert mixed.cagr_pct == pytest.approx(100 * (0.75 ** (365 / 6) - 1))
    unused = found["Growth Dominant"]
    assert (unused.n_steps, unused.days_held, unused.return_pct, unused.cagr_pct, unused.max_drawdown_pct) == (0, 0, 0.0, None, 0.0)
    assert found["-"].max_drawdown_pct == 0.0
    product = math.prod(1 + r.return_pct / 100 for r in found.values())
    assert 100 * (product - 1) == pytest.approx(mixed.buy_hold_return_pct) == pytest.approx(-1.0)
