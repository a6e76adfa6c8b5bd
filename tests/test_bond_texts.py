"""Classes, sentences and ledger labels of bond purchases; the trades are made up for the test."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import bonds as Y


def test_purchase_classes_and_sentences(spark):
    rows = [(95.0, 100.0, 8.25, 1.5), (105.0, 100.0, 6.0, 0.0), (100.0, 100.0, 7.0, 2.0), (95.0, 100.0, None, 1.0), (95.0, 100.0, 0.0, 1.0)]
    trades = spark.createDataFrame(rows, "price double, face double, ytm double, accrued double")
    klass = Y.purchase_class(F.col("price"), F.col("face"))
    found = [tuple(r) for r in trades.select(klass, Y.purchase_sentence(klass, F.col("ytm"), F.col("accrued"))).collect()]
    assert found == [
        ("Discount", "🟢 Discount — Higher YTM of 8.25% due to lower entry price. Accrued Interest: ₹1.50"),
        ("Premium", "🔴 Premium — Lower YTM of 6.00% due to higher entry price. Accrued Interest: ₹0.00"),
        ("Par", "🟡 Par — YTM matches coupon rate. Accrued Interest: ₹2.00"),
        ("Discount", None),
        ("Discount", None),
    ]


@pytest.mark.parametrize(
    "ytm, band", [(-0.1, None), (0.0, "0-5"), (4.99, "0-5"), (5.0, "5-10"), (10.0, "10-20"), (20.0, "10-20"), (20.1, None), (None, None)]
)
def test_yield_bands(spark, ytm, band):
    assert spark.createDataFrame([(ytm,)], "y double").select(Y.yield_band(F.col("y"))).first()[0] == band


def test_ledger_rows_are_described(spark):
    trades = spark.createDataFrame([(1, 95.0, 100.0), (2, 105.0, 100.0), (3, 100.0, 100.0)], "trade_id long, price double, face_value double")
    rows = [(t, seq, a) for t, price in ((1, 95.0), (2, 105.0), (3, 100.0)) for seq, a in ((1, -price), (2, 4.0), (3, 104.0))]
    ledger = spark.createDataFrame(rows, "trade_id long, seq int, amount double")
    found = {(r.trade_id, r.seq): r.description for r in Y.ledger_labels(ledger, trades).collect()}
    buys = {1: "🟢 Discount Buy", 2: "🔴 Premium Buy", 3: "⚪ Par Buy"}
    assert found == {(t, s): {1: buys[t], 2: "Coupon Payment", 3: "Final Coupon + Principal"}[s] for t in buys for s in (1, 2, 3)}
