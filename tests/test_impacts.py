"""Falls and recoveries around events, and sentences on returns; the prices are made up for the test."""

import datetime as dt

import pytest

from marketlens.operators import returns as R
from marketlens.operators.impacts import event_impacts

D = dt.date


def test_fall_and_recovery_by_hand(spark):
    prices = {
        "fell": [100, None, 80, 60, 60, 90, 101], "rose": [100, 0, 110, 120, 105, 130, 90], "late": [None, None, 5, 6, 7, 8, 9],
        "down": [100, 0, 90, 80, 85, 99, 99.5],
    }
    rows = [(s, D(2020, 3, i + 1), None if p is None else float(p)) for s, values in prices.items() for i, p in enumerate(values)]
    market = spark.createDataFrame(rows, "series_id string, obs_date date, price double")
    events = [("c", "shock", D(2020, 3, 3), D(2020, 3, 5)), ("c", "before all", D(2019, 1, 1), D(2019, 2, 1))]
    found = event_impacts(market, spark.createDataFrame(events, "calendar string, event string, start_date date, end_date date"))
    found = {r.series_id: tuple(r)[3:] for r in found.collect()}
    assert found == {
        "fell": (D(2020, 3, 1), 100.0, D(2020, 3, 4), 60.0, pytest.approx(-40.0), D(2020, 3, 7), 6),
        "rose": (D(2020, 3, 1), 100.0, D(2020, 3, 5), 105.0, pytest.approx(5.0), D(2020, 3, 5), 4),
        "down": (D(2020, 3, 1), 100.0, D(2020, 3, 4), 80.0, pytest.approx(-20.0), None, None),
    }


def test_sentences_on_returns(spark):
    rows = [("S", "COVID-19", "Defensive Play", 12.345, 1.25, 456.9, 456), ("S", "-", "Mixed Signal", 7.0, 2.0, 730.0, 730), ("S", "-", "-", None, 2.0, 730.0, 730)]
    kpis = spark.createDataFrame(rows, "series_id string, event string, behavior string, max_cagr_pct double, avg_years double, avg_days double, avg_days_int long")
    found = {r.behavior: r.narrative for r in R.return_narratives(kpis).collect()}
    assert found == {
        "Defensive Play": f"During COVID-19, Defensive Play behavior yielded up to {12.345:.2f}% CAGR over an average duration of {1.25:.1f} years (456 days).",
        "Mixed Signal": "During normal market, Mixed Signal behavior yielded up to 7.00% CAGR over an average duration of 2.0 years (730 days).",
        "-": None,
    }
