"""Raw CSV valuation exports, one table row per text line, into typed market rows.

Input lines are ``(file_name, line_no, line)``; line 1 of each file is its
header.  Headers vary between exports (padded names, misspelt yield column,
blank or 'Unnamed' columns, varying order, no P/B), so every file's header
is resolved to column positions once, and data lines are parsed against
their file's positions.  All parsing is Column expressions: fields are split
with a quote-aware pattern, numbers use ``try_cast`` and dates
``try_to_date`` with an exact shape check, so bad cells become NULL instead
of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma and the field after it; commas within double quotes belong to the field.
CSV_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'

# Header spellings of the dividend-yield column, mapped to the canonical name.
YIELD_ALIASES = {"Dividend Yeild": "Dividend Yield", "Div Yield %": "Dividend Yield"}
# Canonical header name -> market column.
VALUE_COLUMNS = {"Price": "price", "P/E": "pe", "P/B": "pb", "Dividend Yield": "dividend_yield"}
DATE_HEADERS = ["Date", "IndexName"]

DAY_FIRST = r"^\d{2}-\d{2}-\d{4}$"
ISO = r"^\d{4}-\d{2}-\d{2}$"


def csv_fields(line: Column) -> Column:
    """Fields of one CSV record; quoted ones lose their quotes, and doubled quotes in them become single.

    A quote that is never closed is an ordinary character.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    inner = lambda f: F.replace(F.regexp_extract(f, r'^"(.*)"$', 1), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(r'^".*"$'), inner(f)).otherwise(f))


def clean_header_name(raw: Column) -> Column:
    """Trimmed header name, yield spelling fixed; NULL for blank or 'Unnamed' columns."""
    name = F.trim(raw)
    for alias, canonical in YIELD_ALIASES.items():
        name = F.when(name == F.lit(alias), F.lit(canonical)).otherwise(name)
    return F.when((name == "") | name.contains("Unnamed"), F.lit(None).cast("string")).otherwise(name)


def series_from_file(file_name: Column) -> Column:
    """Series code: the file's base name without '.csv'."""
    return F.regexp_extract(file_name, r"([^/]+?)(\.csv)?$", 1)


def parse_date(cell: Column) -> Column:
    """dd-mm-yyyy or yyyy-mm-dd; NULL for any other shape or a day that does not exist."""
    v = F.trim(cell)
    return (
        F.when(v.rlike(DAY_FIRST), F.try_to_date(v, "dd-MM-yyyy"))
        .when(v.rlike(ISO), F.try_to_date(v, "yyyy-MM-dd"))
    )


def parse_number(cell: Column) -> Column:
    """Double, or NULL for empty, 'NA' or non-numeric cells."""
    v = F.trim(cell)
    return F.when(v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), v.cast("double"))


def read_lines(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The lines of CSV files as ``(file_name, line)``, and their first lines as ``(file_name, line_no, line)``.

    A large file is read by several tasks.  Its first line is the first one of
    the part that starts at its first byte; nothing else depends on the order
    of lines.  Lines end with LF or CRLF.  A folder is read with all below it.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    # Spark gives the path with characters escaped, but a plus sign for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_name")
    line = F.regexp_replace("value", r"\r$", "").alias("line")
    lines = text.select(path, line, F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("at", F.monotonically_increasing_id()).groupBy("file_name")
    headers = first.agg(F.min_by("line", "at").alias("line")).select("file_name", F.lit(1).alias("line_no"), "line")
    return lines.select("file_name", "line"), headers


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: position, raw_name, column_name."""
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.posexplode(csv_fields(F.col("line"))))
    return headers.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col").alias("raw_name"),
        clean_header_name(F.col("col")).alias("column_name"),
    )


def header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: 1-based positions of the date and value columns (NULL if absent)."""
    fields = header_fields(lines)
    aggs = [
        F.coalesce(
            *[F.min(F.when(F.col("column_name") == F.lit(h), F.col("position"))) for h in DATE_HEADERS]
        ).alias("date_pos")
    ]
    for header, col in VALUE_COLUMNS.items():
        aggs.append(F.min(F.when(F.col("column_name") == F.lit(header), F.col("position"))).alias(f"{col}_pos"))
    return fields.groupBy("file_name").agg(*aggs)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their file's positions resolved: obs_date and the four values."""
    return parsed_records(data_lines(lines), header_positions(lines))


def parsed_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``records(file_name, line)`` parsed by the columns' ``positions`` in their files."""
    rows = records.join(positions, "file_name", "left").withColumn("_f", csv_fields(F.col("line")))

    def field(pos: str) -> Column:
        return F.when(
            F.col(pos).isNotNull() & (F.col(pos) <= F.size("_f")), F.element_at("_f", F.col(pos).cast("int"))
        )

    out = rows.withColumns(
        {
            "series_id": series_from_file(F.col("file_name")),
            "obs_date": parse_date(field("date_pos")),
            **{c: parse_number(field(f"{c}_pos")) for c in VALUE_COLUMNS.values()},
        }
    )
    return out.drop("_f")
