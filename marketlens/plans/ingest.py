"""Ingest and curation jobs: raw CSV exports, the daily feed, and CSV exports out.

``ingest_valuation_files`` turns raw export lines into typed market rows
(bad lines quarantined), ``curate_index_daily`` keeps one row per
(series_id, obs_date) of the feed and merges new deliveries idempotently,
and ``export_return_files`` writes the ranked return entries as named CSV
exports.  Writers take their output folder as an argument; lineage is cut
with ``checkpoint()`` in the session's checkpoint folder before a table is
rewritten from itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.operators import returns as R
from marketlens.operators.quality import feed_audit
from marketlens.plans import market
from marketlens.sources import valuation_csv as V
from marketlens.sources.storage import checkpointed, new_folder
from marketlens.sources.tables import MARKET_VALUES, read_table

CURATED_COLUMNS = ["series_id", "obs_date", "price", "pe", "pb", "dividend_yield", "received_at"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valuation_files").select("file_name", "line_no", "line")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header field of every raw file: position, raw name, cleaned name (NULL = dropped)."""
    return V.header_fields(_lines(spark, data_dir))


def parse_obs_dates(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Parsed date of every data line; with ``on_error='raise'`` a bad date fails the job."""
    parsed = V.parsed_lines(_lines(spark, data_dir)).select("file_name", "line_no", "obs_date")
    if on_error == "raise":
        bad = F.raise_error(F.concat(F.lit("unparseable date in "), F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string")))
        return parsed.withColumn("obs_date", F.when(F.col("obs_date").isNull(), bad.cast("date")).otherwise(F.col("obs_date")))
    if on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'raise', not {on_error!r}")
    return parsed


def _checked_for_date_column(parsed: DataFrame) -> DataFrame:
    """Fail when a file has no date column (checked lazily, per row of that file)."""
    missing = F.raise_error(F.concat(F.lit("no Date or IndexName column in "), F.col("file_name")))
    return parsed.withColumn(
        "obs_date", F.when(F.col("date_pos").isNull(), missing.cast("date")).otherwise(F.col("obs_date"))
    )


def market_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Typed market rows from export lines; the latest line wins for a repeated date."""
    parsed = _checked_for_date_column(V.parsed_lines(lines))
    good = parsed.where(F.col("obs_date").isNotNull())
    latest = F.max_by(F.struct(*[F.col(c) for c in MARKET_VALUES]), F.struct("line_no", "file_name"))
    rows = good.groupBy("series_id", "obs_date").agg(latest.alias("_v"))
    return rows.select("series_id", "obs_date", *[F.col(f"_v.{c}").alias(c) for c in MARKET_VALUES])


def ingest_valuation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed market rows from the raw export lines table."""
    return market_rows_from_lines(_lines(spark, data_dir))


def read_market_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed market rows straight from CSV export files (any Spark path or glob), one for each record with a date.

    The series code is each file's base name; headers are resolved per file,
    and a file without a date column fails the job.  Repeated records and dates
    all stay: what to make of them is up to the caller.
    """
    lines, headers = V.read_lines(spark, paths)
    # the header has no date in its date column, so it is left out with other lines that have none
    parsed = _checked_for_date_column(V.parsed_records(lines.where("line != ''"), V.header_positions(headers)))
    return parsed.where(F.col("obs_date").isNotNull()).select("series_id", "obs_date", *MARKET_VALUES)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose date is missing or impossible, as delivered."""
    parsed = V.parsed_lines(_lines(spark, data_dir))
    return parsed.where(F.col("obs_date").isNull()).select("file_name", "line_no", "line")


def write_ingested(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed rows partitioned by series_id and the quarantined lines."""
    base = out_dir.rstrip("/")
    paths = {"market": f"{base}/market", "quarantine": f"{base}/quarantined_lines"}
    rows = ingest_valuation_files(spark, data_dir).repartition("series_id")  # one file a series
    rows.write.mode("overwrite").partitionBy("series_id").parquet(paths["market"])
    quarantined_lines(spark, data_dir).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def stored_valuation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write market rows and quarantined lines to a new folder beside the checkpoints; return the market rows."""
    paths = write_ingested(spark, data_dir, new_folder(spark, "valuation-files"))
    return read_by_series(spark, paths["market"]).select("series_id", "obs_date", *MARKET_VALUES)


# --- curation of the daily feed --------------------------------------------


def curated_rows(feed: DataFrame) -> DataFrame:
    """One row per (series_id, obs_date); of differing deliveries the latest received wins."""
    latest = F.max_by(F.struct(*[F.col(c) for c in MARKET_VALUES]), F.col("received_at"))
    rows = feed.groupBy("series_id", "obs_date").agg(latest.alias("_v"), F.max("received_at").alias("received_at"))
    return rows.select("series_id", "obs_date", *[F.col(f"_v.{c}").alias(c) for c in MARKET_VALUES], "received_at")


def curate_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated market table: the feed with re-delivered copies counted once."""
    return curated_rows(read_table(spark, data_dir, "index_daily").select(*CURATED_COLUMNS))


def index_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each series of the daily feed as delivered."""
    return feed_audit(read_table(spark, data_dir, "index_daily"))


def read_by_series(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by series_id, whose codes stay text: left to itself Spark reads ``007`` as a number."""
    found = spark.read.parquet(path).schema
    fields = [StructField(f.name, StringType()) if f.name == "series_id" else f for f in found.fields]
    return spark.read.schema(StructType(fields)).parquet(path)


def merge_delivery(spark: SparkSession, delivery: DataFrame, curated_path: str) -> None:
    """Upsert a delivery into the curated table at ``curated_path`` (partitioned by series).

    Only the series present in the delivery are rewritten (dynamic partition
    overwrite).  Re-running with the same or an overlapping delivery leaves
    the table unchanged, and deliveries merge in any order to the same table
    because each key keeps its latest-received values.
    """
    new = delivery.select(*CURATED_COLUMNS)
    try:
        existing = read_by_series(spark, curated_path).select(*CURATED_COLUMNS)
        touched = new.select("series_id").distinct()
        merged = curated_rows(existing.join(touched, "series_id", "left_semi").unionByName(new))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        merged = curated_rows(new)
    # cut the lineage to the table being rewritten before overwriting it
    merged = checkpointed(merged)
    (
        merged.repartition("series_id")  # one file a series
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series_id")
        .parquet(curated_path)
    )


def stored_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a new curated table beside the checkpoints and return that table."""
    path = new_folder(spark, "index-daily")
    merge_delivery(spark, read_table(spark, data_dir, "index_daily"), path)
    return read_by_series(spark, path).select(*CURATED_COLUMNS)


# --- return exports ----------------------------------------------------------


EXPORTED = ["series_id", "event", "behavior", "obs_date", "price", "current_price", "days", "return_pct", "cagr_pct", "rank"]


def _ranked_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked return entries with the name of their export, kept in a table that is partitioned by it."""
    ranked = market.behavior_return_explorer(spark, data_dir)
    name = F.concat(F.regexp_replace(F.concat_ws("_", "behavior", "event"), " ", "_"), F.lit("_ReturnAnalysis.csv"))
    path = new_folder(spark, "return-entries")
    ranked.withColumn("file_name", name).hint("rebalance", "file_name").write.partitionBy("file_name").parquet(path)
    return spark.read.parquet(path)


def write_return_files(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every (behavior, event) export as CSV with a header and list what was written.

    An export is a folder ``<behavior>_<event>_ReturnAnalysis.csv`` of parts.
    Rows are range-partitioned by (series, rank), so a large export is written
    by many tasks and its parts sort in rank order.  Re-running replaces it.
    """
    return _write_exports(_ranked_by_file(spark, data_dir), out_dir)


def _write_exports(ranked: DataFrame, out_dir: str) -> DataFrame:
    files = ranked.groupBy("file_name", "behavior", "event").agg(F.count(F.lit(1)).alias("n_rows"))
    files = checkpointed(files)  # one for each behavior label and event
    for file_name in sorted(row.file_name for row in files.collect()):
        rows = ranked.where(F.col("file_name") == file_name).select(*EXPORTED)  # reads this export's rows only
        ordered = rows.repartitionByRange("series_id", "rank").sortWithinPartitions("series_id", "rank")
        ordered.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(f"{out_dir.rstrip('/')}/{file_name}")
    return files


def export_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to a new folder beside the checkpoints and list them."""
    return write_return_files(spark, data_dir, new_folder(spark, "return-files"))


def stored_return_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports and the KPIs of all entries to a new folder beside the checkpoints; return the entries."""
    folder, ranked = new_folder(spark, "return-explorer"), _ranked_by_file(spark, data_dir)
    _write_exports(ranked, f"{folder}/exports")
    R.return_narratives(R.return_kpis(ranked)).write.parquet(f"{folder}/kpis")
    return ranked.select(*EXPORTED)


def return_entry_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI row and sentence per (series, behavior, event) of the ranked entries."""
    entries = market.behavior_return_explorer(spark, data_dir)
    return R.return_narratives(R.return_kpis(entries))
