"""Jobs that fit models per series run where ``spark.sql.shuffle.partitions`` is not given."""

import datetime as dt

import pytest

from marketlens.plans import models
from marketlens.sources.tables import load_market


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    # a made-up series of 60 days
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    rows = [("A", day(i), 100.0 + i % 7, 20.0 + i % 5, 3.0 + i % 3, 1.0 + i % 4 / 10, dt.datetime(2024, 1, 1)) for i in range(60)]
    folder = tmp_path_factory.mktemp("feed")
    columns = "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double, received_at timestamp"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(folder / "index_daily.parquet"))
    return str(folder)


def test_refreshed_models_need_no_partition_setting(spark, feed):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.unset(setting)
    try:
        metrics, forecasts = models.valuation_models(load_market(spark, feed), 5)
        assert "rmse" in metrics.columns and "series_id" in forecasts.columns
    finally:
        spark.conf.set(setting, before)
