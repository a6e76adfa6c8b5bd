"""Trades are dealt out by their payments, so that long schedules don't crowd a task."""

import datetime as dt

from marketlens.operators import bonds as Y
from marketlens.plans import bonds

TICKETS = (
    "trade_id long, isin string, issuer string, book string, face_value double, price double, coupon_rate_pct double, "
    "settlement_date date, frequency string, maturity_date date, accrued_interest double, booked_at timestamp"
)


def test_parts_follow_the_payments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Y, "PAYMENTS_A_PART", 500)
    terms = (1000.0, 990.0, 6.0, dt.date(2020, 1, 15), " monthly ", dt.date(2040, 1, 20), None, dt.datetime(2020, 1, 15))
    rows = [(i, "ZZ0000000001", "Issuer", "BOOK", *terms) for i in range(100)]
    spark.createDataFrame(rows, TICKETS).write.parquet(str(tmp_path / "bond_trades.parquet"))
    for job in (bonds.period_cashflows, bonds.cumulative_cashflows, bonds.cashflow_ledger):
        assert job(spark, str(tmp_path)).rdd.getNumPartitions() >= 48
    found = bonds.cumulative_cashflows(spark, str(tmp_path)).groupBy("trade_id").agg({"cumulative": "max", "*": "count"})
    assert {tuple(r)[1:] for r in found.collect()} in ({(2205.0, 241)}, {(241, 2205.0)})


def test_ledger_moves_tickets_and_not_payments(spark, tmp_path, capsys):
    terms = (1000.0, 990.0, 6.0, dt.date(2020, 1, 15), "Monthly", dt.date(2021, 1, 20), None, dt.datetime(2020, 1, 15))
    rows = [(i, "ZZ0000000001", "Issuer", "BOOK", *terms) for i in range(10)]
    spark.createDataFrame(rows, TICKETS).write.parquet(str(tmp_path / "bond_trades.parquet"))
    ledger = bonds.cashflow_ledger(spark, str(tmp_path))
    assert ledger.count() == 10 * 13  # the purchase and 12 months with payments
    capsys.readouterr()
    ledger.explain()
    above_the_payments = capsys.readouterr().out.split("Union")[0]
    assert "Window" in above_the_payments and "Exchange" not in above_the_payments


def test_yields_out_of_range_or_without_a_price_are_null(spark):
    rows = [(1.0, 3, 80.0, 1080.0, 1000.0), (1.0, 3, 80.0, 1080.0, None), (1.0, 3, 80.0, 1080.0, 0.001), (2.0, 1, 0.0, 1000.0, 1000.0)]
    flows = spark.createDataFrame(rows, "f double, n int, coupon double, last double, target double")
    found = [r[0] for r in flows.select(Y.solve_yield(*(flows[c] for c in flows.columns))).collect()]
    assert found[1:3] == [None, None]
    assert abs(found[0] - 0.08) < 1e-12 and abs(found[3]) < 1e-12
