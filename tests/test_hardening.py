"""Cases at the edges: constant features, series without usable rows, tied values, inverted intervals, numeric codes."""

import datetime
import math

import pandas as pd
import pytest

from marketlens.operators.events import tag_events
from marketlens.operators.joins import band_join, interval_join
from marketlens.operators.models import history_counts, spread_groups
from marketlens.plans import ingest
from marketlens.plans.models import forecast_valuation
from pyspark.sql import functions as F

DAY = datetime.date(2020, 1, 1)
MARKET = "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double"


def _days(n):
    return [DAY + datetime.timedelta(days=i) for i in range(n)]


@pytest.mark.parametrize("max_rows", [0, 100])
def test_both_join_paths_ignore_inverted_ranges(spark, max_rows):
    facts = spark.createDataFrame([(d, float(i)) for i, d in enumerate(_days(5))], "d date, x double")
    spans = [("ok", DAY, DAY + datetime.timedelta(days=1), 1.0, 2.0), ("inverted", DAY + datetime.timedelta(days=3), DAY, 3.0, 0.0)]
    spans = spark.createDataFrame(spans, "name string, start_date date, end_date date, lo double, hi double")
    dated = interval_join(facts, spans, "d", max_rows=max_rows)
    assert sorted((r.name, r.x) for r in dated.collect()) == [("ok", 0.0), ("ok", 1.0)]
    inside = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
    banded = band_join(facts, spans, inside, F.col("x"), "lo", "hi", how="inner", max_rows=max_rows)
    assert sorted((r.name, r.x) for r in banded.collect()) == [("ok", 1.0), ("ok", 2.0)]


def test_any_number_of_calendars(spark):
    events = spark.createDataFrame(
        [(f"c{i:04}", "e", DAY, DAY) for i in range(1200)], "calendar string, event string, start_date date, end_date date"
    )
    rows = spark.createDataFrame([(d,) for d in _days(2)], "obs_date date")
    tagged = tag_events(rows, events)
    assert tagged.count() == 2400
    assert tagged.filter("event = 'e'").count() == 1200


def test_history_of_a_series_without_usable_rows(spark):
    rows = [("full", d, 1.0 + i, 2.0, 3.0, 4.0) for i, d in enumerate(_days(60))]
    rows += [("no_pb", d, 1.0 + i, 2.0, None, 4.0) for i, d in enumerate(_days(60))]
    found = {r.series_id: (r.n_usable, r.passes) for r in history_counts(spark.createDataFrame(rows, MARKET)).collect()}
    assert found == {"full": (51, True), "no_pb": (0, False)}


def test_forecast_with_a_constant_ratio_stays_plausible(spark):
    rows = [("s", d, 200.0 + i % 7, 20.0 + i % 5, 0.1, 1.0 + i % 3 / 10) for i, d in enumerate(_days(60))]
    found = forecast_valuation(spark.createDataFrame(rows, MARKET), horizon=5).filter("model = 'linear'").collect()
    assert len(found) >= 5
    assert all(math.isfinite(r.predicted) and 100 < r.predicted < 300 for r in found)


def test_series_codes_that_look_like_numbers_stay_apart(spark, tmp_path):
    now = datetime.datetime(2020, 1, 2)
    feed = spark.createDataFrame(
        [(code, DAY, 1.0, 2.0, 3.0, 4.0, now) for code in ("007", "7")], MARKET + ", received_at timestamp"
    )
    for _ in range(2):
        ingest.merge_delivery(spark, feed, str(tmp_path / "curated"))
    merged = ingest.read_by_series(spark, str(tmp_path / "curated"))
    assert sorted(r.series_id for r in merged.collect()) == ["007", "7"]


def test_groups_are_spread_without_a_partition_setting(spark):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    rows = spark.createDataFrame([(f"S{i}", i) for i in range(20)], "series_id string, x int")
    spark.conf.unset(setting)
    try:
        spread = spread_groups(rows)
        assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert sorted(r.x for r in spread.collect()) == list(range(20))
    finally:
        spark.conf.set(setting, before)
