"""Raw CSV lines to typed rows, idempotent curation, and the return exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import ingest
from marketlens.sources import valuation_csv as V

D = dt.date

# a made-up export with padded headers, a misspelt yield column, blank and
# 'Unnamed' columns, an impossible date and a missing P/E
MESSY = [
    "Date, Price ,P/E,P/B,Dividend Yeild,,Unnamed: 6",
    "03-02-2020,101,21,3.1,1.4,,",
    "01-02-2020,100,20,3.0,1.5,,",
    "31-02-2020,102,22,3.2,1.3,,",
    "04-02-2020,103,,3.3,1.2,,",
    '"A disclaimer, quoted, with commas"',
    "",
]


def lines(spark, rows=MESSY, name="landing/valuations/VX1.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(rows)], "file_name string, line_no int, line string")


def test_headers_are_cleaned(spark):
    got = [(r["position"], r["column_name"]) for r in V.header_fields(lines(spark)).orderBy("position").collect()]
    assert got == [(1, "Date"), (2, "Price"), (3, "P/E"), (4, "P/B"), (5, "Dividend Yield"), (6, None), (7, None)]


def test_dates_numbers_and_bad_lines(spark):
    parsed = {r["line_no"]: r for r in V.parsed_lines(lines(spark)).collect()}
    assert parsed[2]["obs_date"] == D(2020, 2, 3) and parsed[2]["dividend_yield"] == 1.4
    assert parsed[4]["obs_date"] is None  # 31 February does not exist
    assert parsed[5]["pe"] is None and parsed[5]["price"] == 103.0
    assert parsed[6]["obs_date"] is None  # the disclaimer is a bad line
    assert 7 not in parsed  # empty lines are not data lines
    assert parsed[2]["series_id"] == "VX1"


def test_iso_dates_and_reordered_columns(spark):
    rows = ["Price,IndexName,Div Yield %,P/E", "10,2021-05-04,NA,12"]
    r = V.parsed_lines(lines(spark, rows, "x/VX2.csv")).first()
    assert (r["obs_date"], r["price"], r["dividend_yield"], r["pe"], r["pb"]) == (D(2021, 5, 4), 10.0, None, 12.0, None)


def test_read_csv_files_from_paths(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "VX7.csv").write_text("\r\n".join(MESSY) + "\r\n")
    (folder / "VX8.csv").write_text("IndexName,Price,P/E,Div Yield %\n2021-01-04,10,5,1.5\n2021-01-04,11,5,1.5\n")
    rows = sorted((r["series_id"], r["obs_date"], r["price"]) for r in ingest.read_market_csv(spark, str(folder)).collect())
    assert rows == [
        ("VX7", D(2020, 2, 1), 100.0),
        ("VX7", D(2020, 2, 3), 101.0),
        ("VX7", D(2020, 2, 4), 103.0),
        ("VX8", D(2021, 1, 4), 10.0),  # both records of the date
        ("VX8", D(2021, 1, 4), 11.0),
    ]


def test_a_file_read_in_parts_gives_the_same_rows(spark, tmp_path):
    name = "A+B 100%.csv"  # made up, to need escaping in a path
    (tmp_path / "below").mkdir()
    records = [f'"{1000 + i},5",{1 + i % 28:02}-03-2021,,{i}' for i in range(3000)]
    (tmp_path / "below" / name).write_text("\n".join(["x,Date,Unnamed: 2, Price ", *records, records[0], ""]))
    (tmp_path / "other.csv").write_text("Price,IndexName\n7,2021-03-01\n")
    whole = ingest.read_market_csv(spark, str(tmp_path))
    expected = sorted((r.series_id, r.obs_date, r.price) for r in whole.collect())
    assert len(expected) == 3002 and {r[0] for r in expected} == {"A+B 100%", "other"}
    assert ("other", D(2021, 3, 1), 7.0) in expected and ("A+B 100%", D(2021, 3, 4), 2999.0) in expected
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 5000)
    try:
        parts = ingest.read_market_csv(spark, str(tmp_path))
        assert V.read_lines(spark, str(tmp_path))[0].rdd.getNumPartitions() > 10
        assert sorted((r.series_id, r.obs_date, r.price) for r in parts.collect()) == expected
    finally:
        spark.conf.set(setting, before)


def test_a_file_without_a_date_column_fails(spark, tmp_path):
    (tmp_path / "VX9.csv").write_text("Price,P/E\n1,2\n")
    with pytest.raises(Exception, match="no Date or IndexName column in .*VX9.csv"):
        ingest.read_market_csv(spark, str(tmp_path)).collect()


def test_bad_dates_are_dropped_or_fail(spark, tmp_path):
    rows = [("landing/VX1.csv", i + 1, line) for i, line in enumerate(MESSY)]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    table.write.parquet(str(tmp_path / "valuation_files.parquet"))
    assert ingest.parse_obs_dates(spark, str(tmp_path)).where("obs_date IS NULL").count() == 2
    with pytest.raises(Exception, match="unparseable date in landing/VX1.csv line 4"):
        ingest.parse_obs_dates(spark, str(tmp_path), on_error="raise").where("line_no = 4").collect()


def test_curated_merge_is_idempotent(spark, tmp_path):
    def delivery(rows):
        return spark.createDataFrame(
            rows, "series_id string, obs_date date, price double, pe double, pb double, dividend_yield double, received_at timestamp"
        )

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    first = delivery([("A", D(2020, 1, 1), 1.0, 2.0, 3.0, 4.0, t0), ("B", D(2020, 1, 1), 5.0, None, None, 1.0, t0)])
    late = delivery([("A", D(2019, 12, 31), 0.5, 2.0, 3.0, 4.0, t1), ("A", D(2020, 1, 1), 1.0, 2.0, 3.0, 4.0, t0)])
    path = str(tmp_path / "curated")
    ingest.merge_delivery(spark, first, path)
    ingest.merge_delivery(spark, late, path)
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("series_id", "obs_date", "price").collect())
    ingest.merge_delivery(spark, late, path)
    ingest.merge_delivery(spark, first, path)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("series_id", "obs_date", "price").collect())
    assert once == twice == [("A", D(2019, 12, 31), 0.5), ("A", D(2020, 1, 1), 1.0), ("B", D(2020, 1, 1), 5.0)]


def test_return_exports_are_named_and_complete(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "exports")
    listing = ingest.write_return_files(spark, folder, out)
    names = {r["file_name"]: r["n_rows"] for r in listing.collect()}
    assert names and all(n.endswith("_ReturnAnalysis.csv") and " " not in n for n in names)
    assert "Mixed_Signal_-_ReturnAnalysis.csv" in names
    assert set(os.listdir(out)) == set(names)
    written = spark.read.option("header", True).csv(f"{out}/*")
    assert written.count() == sum(names.values())
    again = ingest.write_return_files(spark, folder, out)
    assert again.count() == listing.count()
    rewritten = spark.read.option("header", True).csv(f"{out}/*")
    assert rewritten.count() == sum(names.values())
    assert rewritten.where(F.col("rank").isNull()).count() == 0


def test_csv_fields_with_quotes(spark):
    cases = {
        'a,b,c': ["a", "b", "c"],
        '"1,234.5",x,': ["1,234.5", "x", ""],
        ',,': ["", "", ""],
        '': [""],
        '"say ""hi"", twice",""': ['say "hi", twice', ""],
        'a,"b,c': ["a", '"b', "c"],
        ",".join(['"1,0"'] * 20_000): ["1,0"] * 20_000,
    }
    lines = spark.createDataFrame([(line,) for line in [*cases, None]], "line string")
    found = {r.line: r.fields for r in lines.select("line", V.csv_fields(F.col("line")).alias("fields")).collect()}
    assert found == {**cases, None: None}
