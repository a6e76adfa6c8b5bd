"""Returns some years after a day; the prices are made up for the test."""

import datetime as dt

import pytest

from marketlens.operators.returns import forward_returns

D = dt.date


def test_the_end_is_the_first_price_from_the_day_on(spark):
    start = D(2019, 1, 1)
    days = [(0, 100.0, 10.0, "Safe"), (364, 50.0, 10.0, None), (365, 110.0, None, None), (730, None, 9.0, "Safe"), (734, 40.0, 9.0, "Safe"), (800, 0.0, 9.0, "Safe")]
    rows = [("S", start + dt.timedelta(days=d), p, pe, 1.0, z) for d, p, pe, z in days] + [("T", start + dt.timedelta(days=400), 7.0, 1.0, 1.0, None)]
    table = spark.createDataFrame(rows, "series_id string, obs_date date, price double, pe double, dividend_yield double, zone string")
    found = sorted((r.zone, r.horizon_years, r.cagr_pct, r.lost) for r in forward_returns(table, (1, 2)).collect())
    assert found == [
        ("-", 1, pytest.approx(100 * (0.8 ** (365 / 370) - 1)), True),
        ("Safe", 1, pytest.approx(10.0), False),
        ("Safe", 2, pytest.approx(100 * (0.4 ** (365 / 734) - 1)), True),
    ]
