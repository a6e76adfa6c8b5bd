"""Bond tickets: de-duplication, frequency normalisation and validation.

Tickets can be re-sent; copies are identical, so one row per ``trade_id``
is kept.  The hash exchange on ``trade_id`` that removes them is the only
shuffle of the per-trade jobs: schedules, cash flows and yields are
map-side expressions on each trade, and per-trade groupings downstream
reuse that partitioning.  ``trade_id`` is spread evenly, unlike ``isin``
(one benchmark bond holds a large share of trades) or ``book``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null
from marketlens.sources.tables import read_table

# Canonical coupon frequencies and their payments per year.
FREQUENCIES = {"Annual": 1, "Semi-Annual": 2, "Quarterly": 4, "Monthly": 12}

TERMS = ["face_value", "price", "coupon_rate_pct", "settlement_date", "maturity_date"]
TICKET_COLUMNS = [
    "trade_id",
    "isin",
    "issuer",
    "book",
    "face_value",
    "price",
    "coupon_rate_pct",
    "settlement_date",
    "frequency",
    "maturity_date",
    "accrued_interest",
    "booked_at",
]

# Columns the pricing and reporting jobs use; free-text issuer and booking
# stamps are left out of their scans.
PRICING_COLUMNS = [c for c in TICKET_COLUMNS if c not in ("issuer", "booked_at")]

VALID, MISSING_TERM, BAD_FREQUENCY = "valid", "missing_term", "bad_frequency"


def normalized_frequency(raw: Column) -> Column:
    """Canonical frequency name after trimming and ignoring case, else NULL."""
    key = F.lower(F.trim(raw))
    out = F.lit(None).cast("string")
    for name in FREQUENCIES:
        out = F.when(key == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def ticket_status(df: DataFrame) -> Column:
    missing = None
    for t in TERMS:
        cond = F.col(t).isNull()
        missing = cond if missing is None else (missing | cond)
    return (
        F.when(missing, F.lit(MISSING_TERM))
        .when(F.col("frequency").isNull(), F.lit(BAD_FREQUENCY))
        .otherwise(F.lit(VALID))
    )


def checked_tickets(bond_trades: DataFrame, columns: list[str] | None = None, parts: int | None = None) -> DataFrame:
    """One row per trade_id with the normalised frequency and a ``status``.

    ``columns`` (default: the pricing columns) must include every term;
    since copies of a ticket are identical in every column, a distinct over
    any column set containing ``trade_id`` keeps exactly one row per trade.
    ``parts`` is the number of partitions that trades are dealt into; by
    default it follows from the size of the tickets.
    """
    doubles = ["face_value", "price", "coupon_rate_pct", "accrued_interest"]
    wanted = list(columns or PRICING_COLUMNS)
    cols = [nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in wanted]
    # A hash distinct inside the trade_id partitioning removes the copies
    # without a sort-based aggregate.
    dealt = ["trade_id"] if parts is None else [parts, "trade_id"]
    once = bond_trades.select(*cols).repartition(*dealt).distinct()
    normalized = once.withColumn("frequency", normalized_frequency(F.col("frequency")))
    return normalized.withColumn("status", ticket_status(normalized))


def valid_trades(tickets: DataFrame) -> DataFrame:
    """Valid tickets with missing accrued interest counted as 0."""
    return tickets.where(F.col("status") == F.lit(VALID)).withColumn(
        "accrued_interest", F.coalesce(F.col("accrued_interest"), F.lit(0.0))
    ).drop("status")


def quarantined_trades(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("status") != F.lit(VALID))


def load_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_trades(checked_tickets(read_table(spark, data_dir, "bond_trades")))
