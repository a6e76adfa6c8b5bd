"""Worth of bond books under moved yields, against a sum over dated cash flows; the trades are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import bonds as Y

AS_OF = dt.date(2025, 2, 28)
TRADES = (
    "trade_id long, book string, face_value double, price double, coupon_rate_pct double, accrued_interest double, "
    "frequency string, settlement_date date, maturity_date date"
)


@pytest.fixture(scope="module")
def yields(spark):
    pick = random.Random(7)
    rows = []
    for i in range(1500):
        settled = dt.date(2021, 1, 1) + dt.timedelta(days=pick.randint(0, 1700))
        if i % 5 == 0:
            settled = dt.date(2022, pick.choice([1, 3, 5, 8, 12]), 31)  # days that shorter months don't have
        if i % 11 == 0:
            settled = dt.date(2024, 8, 28)
        matures = settled + dt.timedelta(days=pick.randint(1, 2500))
        if i % 3 == 0:
            matures = settled.replace(year=settled.year + pick.randint(1, 9), day=min(settled.day, 28))
        rate = pick.choice([0.0, 4.0, 7.5])
        frequency = pick.choice(["Annual", "Semi-Annual", "Quarterly", "Monthly"])
        rows.append((i, pick.choice("XYZ"), 100.0 * pick.randint(1, 9), 95.0, rate, 0.5, frequency, settled, matures))
    table = spark.createDataFrame(rows, TRADES).withColumn("price", F.col("face_value") * 0.97)
    return Y.yield_to_maturity(Y.with_cashflows(table)).cache()


def test_payments_made_counts_the_schedule(yields):
    made = {r.trade_id: r.made for r in yields.select("trade_id", Y.payments_made(F.lit(AS_OF)).alias("made")).collect()}
    due = dict.fromkeys(made, 0)
    for r in Y.explode_cashflows(yields).where(F.col("pay_date") <= F.lit(AS_OF)).collect():
        due[r.trade_id] += 1
    assert made == due


def test_worth_is_that_of_the_remaining_flows(yields):
    flows = defaultdict(list)
    for r in Y.explode_cashflows(yields).where(F.col("pay_date") > F.lit(AS_OF)).orderBy("period_no").collect():
        flows[r.trade_id].append(r.cashflow)
    worth, trades, face = defaultdict(float), defaultdict(int), defaultdict(float)
    for r in yields.collect():
        f = r.freq_per_year
        if r.ytm_pct is None or not r.settlement_date <= AS_OF < r.maturity_date or 1 + (r.ytm_pct - 2) / (100 * f) <= 0:
            continue
        for s in (-2, -1, 0, 1, 2):
            worth[r.book, s] += sum(c / (1 + (r.ytm_pct + s) / (100 * f)) ** k for k, c in enumerate(flows[r.trade_id], 1))
            trades[r.book, s] += 1
            face[r.book, s] += r.face_value
    found = {(r.book, r.shift_pct): r for r in Y.book_rate_risk(yields, AS_OF).collect()}
    assert set(found) == set(worth) and len(found) == 15
    for key, r in found.items():
        assert (r.n_trades, r.face_value) == (trades[key], pytest.approx(face[key]))
        assert r.market_value == pytest.approx(worth[key], rel=1e-9)
        assert r.change_pct == pytest.approx(100 * (worth[key] / worth[key[0], 0] - 1), abs=1e-7)
    assert all(found[b, s].market_value > found[b, s + 1].market_value for b in "XYZ" for s in (-2, -1, 0, 1))
