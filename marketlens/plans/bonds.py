"""End-to-end bond jobs over a folder of parquet tables.

Tickets are de-duplicated and validated once (one exchange on
``trade_id``); schedules, cash flows and yields are then per-trade
expressions.  Jobs that group by instrument or book (skewed keys) use
partial aggregation or mergeable sketches so a hot key never gathers its
rows in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import bonds as Y
from marketlens.operators.behavior import approx_quartiles
from marketlens.operators.quantiles import exact_median
from marketlens.sources.bond_tickets import (
    TICKET_COLUMNS,
    VALID,
    checked_tickets,
    load_valid_trades,
    quarantined_trades,
    valid_trades,
)
from marketlens.sources.storage import checkpointed, new_folder
from marketlens.sources.tables import read_table


def _flows(spark: SparkSession, data_dir: str, pay_final_coupon: bool = False) -> DataFrame:
    return Y.with_cashflows(load_valid_trades(spark, data_dir), pay_final_coupon)


def _yields(spark: SparkSession, data_dir: str, pay_final_coupon: bool = False) -> DataFrame:
    return Y.yield_to_maturity(_flows(spark, data_dir, pay_final_coupon))


def _dealt_flows(spark: SparkSession, data_dir: str, pay_final_coupon: bool = False) -> DataFrame:
    """Flows dealt by trade into so many parts that the payments of each can be grouped."""
    tickets = read_table(spark, data_dir, "bond_trades")
    dealt = checked_tickets(tickets, parts=Y.payment_parts(tickets))
    return Y.with_cashflows(valid_trades(dealt), pay_final_coupon)


def _exploded(spark: SparkSession, data_dir: str, pay_final_coupon: bool = False) -> DataFrame:
    flows = _dealt_flows(spark, data_dir, pay_final_coupon)
    return Y.label_cashflows(Y.explode_cashflows(flows, ["trade_id", "price"]), pay_final_coupon)


def bond_trade_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status ('valid', 'missing_term', 'bad_frequency') and normalised frequency per trade."""
    tickets = checked_tickets(read_table(spark, data_dir, "bond_trades"))
    return tickets.select("trade_id", "status", "frequency")


def write_validated_trades(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write valid trades and quarantined tickets (with their status) as parquet tables."""
    tickets = checked_tickets(read_table(spark, data_dir, "bond_trades"), TICKET_COLUMNS)
    paths = {"valid": f"{out_dir.rstrip('/')}/valid_trades", "quarantine": f"{out_dir.rstrip('/')}/quarantined_trades"}
    valid_trades(tickets).write.mode("overwrite").parquet(paths["valid"])
    quarantined_trades(tickets).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def split_bond_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined tickets to a new folder beside the checkpoints; list both with their status."""
    paths = write_validated_trades(spark, data_dir, new_folder(spark, "bond-tickets"))
    valid = spark.read.parquet(paths["valid"]).select("trade_id", F.lit(VALID).alias("status"), "frequency")
    return valid.unionByName(spark.read.parquet(paths["quarantine"]).select("trade_id", "status", "frequency"))


def coupon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per year, months between payments and coupon per period."""
    out = Y.coupon_terms(load_valid_trades(spark, data_dir))
    return out.select("trade_id", "freq_per_year", "step_months", "coupon_amount")


def coupon_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment dates of every trade, stepping from settlement to maturity."""
    return Y.explode_cashflows(_flows(spark, data_dir)).select("trade_id", "period_no", "pay_date")


def bond_cashflows(spark: SparkSession, data_dir: str, pay_final_coupon: bool = False) -> DataFrame:
    """Cash flow and label of every scheduled payment."""
    return _exploded(spark, data_dir, pay_final_coupon).select(
        "trade_id", "period_no", "pay_date", "cashflow", "label", "year", "month"
    )


def cumulative_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each trade's inflows beside its purchase price."""
    out = Y.cumulative_cashflows(_exploded(spark, data_dir))
    return out.select("trade_id", "period_no", "cashflow", "cumulative", F.col("price").alias("purchase_price"))


def cashflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash flows and running totals as rupee text."""
    out = Y.cashflow_report(Y.cumulative_cashflows(_exploded(spark, data_dir)))
    return out.select("trade_id", "period_no", "cashflow_text", "cumulative_text")


def bond_price_at_yield(spark: SparkSession, data_dir: str, yield_pct: float | None = None) -> DataFrame:
    """Price of each trade's flows at a yield (default: its own coupon rate)."""
    flows = _flows(spark, data_dir)
    y = F.col("coupon_rate_pct") if yield_pct is None else F.lit(float(yield_pct))
    out = Y.price_at_yield(flows.withColumn("yield_pct", y.cast("double")), F.col("yield_pct"))
    return out.select("trade_id", "yield_pct", "model_price")


def yield_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield to maturity (percent) of every valid trade."""
    return _yields(spark, data_dir).select("trade_id", "ytm_pct")


def book_rate_risk(spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)) -> DataFrame:
    """What each book's outstanding trades are worth, and would be if yields moved by up to two points."""
    return Y.book_rate_risk(_yields(spark, data_dir), as_of)


def final_coupon_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield when an aligned maturity also pays its last coupon, and the change from the default."""
    flows = _flows(spark, data_dir, pay_final_coupon=True)
    both = Y.yield_to_maturity(flows, "ytm_pct")
    default_last = F.when(F.col("aligned"), F.col("face_value")).otherwise(F.col("final_cashflow"))
    default_y = Y.solve_yield(
        F.col("freq_per_year").cast("double"),
        F.col("n_flows"),
        F.col("coupon_amount"),
        default_last,
        F.col("price") + F.col("accrued_interest"),
    )
    both = both.withColumn("_default_pct", default_y * 100.0 + 0.0)
    return both.select("trade_id", "ytm_pct", (F.col("ytm_pct") - F.col("_default_pct")).alias("diff_pct"))


def purchase_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount / premium / par and the explanatory sentence per trade."""
    y = _yields(spark, data_dir)
    klass = Y.purchase_class(F.col("price"), F.col("face_value"))
    return y.select(
        "trade_id",
        klass.alias("purchase_class"),
        Y.purchase_sentence(klass, F.col("ytm_pct"), F.col("accrued_interest")).alias("sentence"),
    )


def yield_vs_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield minus coupon rate and the gauge band of the yield."""
    y = _yields(spark, data_dir)
    return y.select(
        "trade_id",
        "ytm_pct",
        (F.col("ytm_pct") - F.col("coupon_rate_pct")).alias("yield_minus_coupon_pct"),
        Y.yield_band(F.col("ytm_pct")).alias("yield_band"),
    )


def period_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inflows per trade by year (annual bonds) or month."""
    return Y.period_cashflows(_exploded(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    flows = _dealt_flows(spark, data_dir)
    periods = Y.period_cashflows(Y.explode_cashflows(flows))
    return Y.cashflow_ledger(flows, periods), flows


def cashflow_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade: period inflows plus the buy row, numbered in label order."""
    ledger, _ = _ledger(spark, data_dir)
    return ledger.select("trade_id", "seq", "period_label", "kind", "amount")


def ledger_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of every ledger row."""
    ledger, flows = _ledger(spark, data_dir)
    return Y.ledger_labels(ledger, flows).select("trade_id", "seq", "description")


def book_cashflow_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected inflows per trading book and month across its trades.

    Each flow carries a flag for its trade's first payment in that month,
    so paying trades are counted by a plain partial sum; ``book`` is a
    skewed key, and both sums combine map-side before the exchange.
    """
    flows = Y.explode_cashflows(_flows(spark, data_dir), ["trade_id", "book"])
    return Y.book_ladder(flows)


def isin_yield_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument: trade count, solved count, min / median / max yield, settlement span.

    ``isin`` is skewed (a benchmark bond holds a large share of trades), so
    counts and extremes are partial aggregates and the median is the
    bracketed exact median.
    """
    # the narrow yield projection feeds the statistics and the median
    y = checkpointed(_yields(spark, data_dir).select("isin", "ytm_pct", "settlement_date"))
    stats = y.groupBy("isin").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count("ytm_pct").alias("n_solved"),
        F.min("ytm_pct").alias("min_ytm_pct"),
        F.max("ytm_pct").alias("max_ytm_pct"),
        F.min("settlement_date").alias("first_settlement"),
        F.max("settlement_date").alias("last_settlement"),
    )
    med = exact_median(y, ["isin"], "ytm_pct", out="median_ytm_pct")
    return stats.join(med, "isin", "left").select(
        "isin",
        "n_trades",
        "n_solved",
        "min_ytm_pct",
        "median_ytm_pct",
        "max_ytm_pct",
        "first_settlement",
        "last_settlement",
    )


def approx_isin_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate yield quartiles per instrument from mergeable sketches."""
    # the sketch skips NULL yields; a filter on the solved yield would be
    # pushed down and re-expand the solver expression in the scan projection
    q = approx_quartiles(_yields(spark, data_dir), ["isin"], ["ytm_pct"], count_col="ytm_pct")
    q = q.where(F.col("n") > 0)
    return q.select("isin", "n", F.col("ytm_pct_q25").alias("q25"), F.col("ytm_pct_q50").alias("q50"), F.col("ytm_pct_q75").alias("q75"))


def yield_reprice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: repricing every trade at its solved yield must return its dirty price."""
    y = _yields(spark, data_dir)
    priced = Y.price_at_yield(y, F.col("ytm_pct"))
    err = F.abs(F.col("model_price") - (F.col("price") + F.col("accrued_interest")))
    return priced.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count("ytm_pct").alias("n_solved"),
        F.max(F.when(F.col("ytm_pct").isNotNull(), err)).alias("max_abs_error"),
    )


def bond_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid trade: schedule size, yield, purchase class and yield band."""
    y = _yields(spark, data_dir)
    return y.select(
        "trade_id",
        "isin",
        F.col("n_flows").cast("int").alias("n_flows"),
        "ytm_pct",
        Y.purchase_class(F.col("price"), F.col("face_value")).alias("purchase_class"),
        (F.col("ytm_pct") - F.col("coupon_rate_pct")).alias("yield_minus_coupon_pct"),
        Y.yield_band(F.col("ytm_pct")).alias("yield_band"),
    )


def write_bond_yield_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run the bond report and write its tables.

    Writes ``report`` (one row per valid trade), ``cashflows`` keyed by
    (trade_id, period_no), ``ledger`` keyed by (trade_id, period_label, kind),
    buy rows included, and the ``quarantine`` of invalid tickets.  The validated trades are written once
    and re-read, so every output derives from the same de-duplicated input.
    """
    base = out_dir.rstrip("/")
    paths = write_validated_trades(spark, data_dir, base)
    trades = spark.read.parquet(paths["valid"])
    flows = Y.with_cashflows(trades)
    report = Y.yield_to_maturity(flows).select(
        "trade_id",
        "isin",
        F.col("n_flows").cast("int").alias("n_flows"),
        "ytm_pct",
        Y.purchase_class(F.col("price"), F.col("face_value")).alias("purchase_class"),
        (F.col("ytm_pct") - F.col("coupon_rate_pct")).alias("yield_minus_coupon_pct"),
        Y.yield_band(F.col("ytm_pct")).alias("yield_band"),
    )
    dealt = Y.with_cashflows(trades.repartition(Y.payment_parts(trades), "trade_id"))
    exploded = Y.label_cashflows(Y.explode_cashflows(flows))
    periods = Y.period_cashflows(Y.explode_cashflows(dealt))
    paths["report"] = f"{base}/report"
    paths["cashflows"] = f"{base}/cashflows"
    paths["ledger"] = f"{base}/ledger"
    report.write.mode("overwrite").parquet(paths["report"])
    exploded.select("trade_id", "period_no", "pay_date", "cashflow", "label", "year", "month").write.mode(
        "overwrite"
    ).parquet(paths["cashflows"])
    Y.cashflow_ledger(dealt, periods).write.mode("overwrite").parquet(paths["ledger"])
    return paths


def stored_bond_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bond report's tables to a new folder beside the checkpoints and return the report."""
    return spark.read.parquet(write_bond_yield_report(spark, data_dir, new_folder(spark, "bond-report"))["report"])
