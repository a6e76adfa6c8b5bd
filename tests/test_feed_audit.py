"""The audit of a daily feed; the deliveries are made up for the tests."""

import datetime as dt

from marketlens.operators.quality import feed_audit

FEED = "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double, received_at timestamp"


def _row(series, day, price=100.0, pe=20.0, pb=3.0, dy=1.0, received=None):
    received = received or dt.datetime(2020, 1, day, 18, tzinfo=dt.timezone.utc)
    return (series, dt.date(2020, 1, day), price, pe, pb, dy, received)


ROWS = [
    _row("A", 1), _row("A", 2), _row("A", 6, pb=None), _row("A", 7, price=None), _row("A", 8),
    _row("A", 9, price=float("nan"), received=dt.datetime(2020, 1, 9, 23, 59, tzinfo=dt.timezone.utc)),
    _row("A", 10, received=dt.datetime(2020, 1, 11, 0, 0, tzinfo=dt.timezone.utc)),
    _row("B", 3), _row("B", 4), _row("C", 2), _row("C", 12),
]


def _audit(spark, rows):
    return {r.series_id: r.asDict() for r in feed_audit(spark.createDataFrame(rows, FEED)).collect()}


def test_audit_by_hand(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # late is late in UTC
    try:
        found = _audit(spark, ROWS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    a, b, c = found["A"], found["B"], found["C"]
    assert (a["n_days"], a["n_copies"], a["n_missing_days"], a["max_gap_days"]) == (7, 0, 2, 4)
    assert (a["n_incomplete"], a["n_stale"], a["n_late"]) == (3, 2, 1)
    assert (b["n_missing_days"], b["max_gap_days"], b["n_stale"]) == (0, 1, 1)
    assert (c["n_missing_days"], c["max_gap_days"]) == (7, 10)
    assert _audit(spark, [_row("A", 5)])["A"]["max_gap_days"] is None


def test_a_row_delivered_again_changes_only_the_copies(spark):
    before, after = _audit(spark, ROWS), _audit(spark, ROWS + [ROWS[0]] * 3 + [ROWS[7]])
    assert {s: r["n_copies"] for s, r in after.items()} == {"A": 3, "B": 1, "C": 0}
    assert {s: r | {"n_copies": 0} for s, r in after.items()} == before
