"""Coupon schedules, cash flows and yields of a portfolio of bond trades.

Everything per trade is an expression over that trade's row: the schedule
size, payment dates and cash flows are closed-form functions of settlement,
maturity and step, and the yield is solved by bisection then Newton steps over a
closed-form price, for a batch of trades at once, so a portfolio of any size is
priced map-side with no shuffle.

Conventions (all whole coupon periods, no day count):

* ``f`` payments a year (Annual 1, Semi-Annual 2, Quarterly 4, Monthly 12),
  ``step = 12 / f`` months, coupon ``c = face * rate / 100 / f``.
* Dates step forward from settlement, each date being the previous one
  plus ``step`` months with the day clamped to the month's length, and the
  clamp sticks (31 Jan -> 28 Feb -> 28 Mar).  Dates strictly before
  maturity are kept and maturity is appended.
* The last date pays ``c + face``; but when maturity falls exactly one step
  after the previous date (an *aligned* maturity) only ``face`` is paid,
  unless ``pay_final_coupon`` is set.
* Price at nominal yield ``y``: ``sum cf_t / (1 + y/f)^t`` for t = 1..n.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import grouped, rupees
from marketlens.sources.bond_tickets import FREQUENCIES, normalized_frequency
from marketlens.sources.storage import checkpointed

# Bracket of nominal annual yields (as fractions) searched by the solver.
YIELD_LO, YIELD_HI = -0.99, 10.0
BISECTION_STEPS = 10
NEWTON_STEPS = 6
# Payments that one task sorts or sums by trade.
PAYMENTS_A_PART = 1_000_000
# Moves of the yield, in percentage points, under which books are valued.
RATE_SHIFTS = (-2, -1, 0, 1, 2)


def _freq_per_year(frequency: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, f in FREQUENCIES.items():
        out = F.when(frequency == F.lit(name), F.lit(f)).otherwise(out)
    return out


def coupon_terms(trades: DataFrame) -> DataFrame:
    """Add ``freq_per_year``, ``step_months`` and ``coupon_amount``."""
    f = _freq_per_year(F.col("frequency"))
    return trades.withColumn("freq_per_year", f).withColumns(
        {
            "step_months": (F.lit(12) / F.col("freq_per_year")).cast("int"),
            "coupon_amount": F.col("face_value") * F.col("coupon_rate_pct") / 100.0 / F.col("freq_per_year"),
        }
    )


def payment_parts(tickets: DataFrame) -> int:
    """How many parts to deal trades into before their payments are grouped, at least one a core.

    A trade is one small row but may have hundreds of payments, so parts of
    bounded bytes of tickets would not bound what a task has to hold.
    """
    terms = coupon_terms(tickets.withColumn("frequency", normalized_frequency(F.col("frequency"))))
    months = _month_index(F.col("maturity_date")) - _month_index(F.col("settlement_date"))
    payments = terms.agg(F.sum(F.greatest(months / F.col("step_months"), F.lit(0)) + 1)).first()[0] or 0
    return max(tickets.sparkSession.sparkContext.defaultParallelism, int(payments // PAYMENTS_A_PART) + 1)


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _first_step_table(months: set[int]) -> dict[int, int]:
    """For every (start month, step) key ``month * 100 + step``: the first step
    k >= 1 (within one year of steps) landing in one of ``months``.

    Months of a schedule repeat every ``12 / step`` steps, so one year of
    steps decides; starts that never reach such a month are absent.
    """
    table = {}
    for m0 in range(1, 13):
        for step in (1, 2, 3, 6, 12):
            for k in range(1, 12 // step + 1):
                if (m0 - 1 + k * step) % 12 + 1 in months:
                    table[m0 * 100 + step] = k
                    break
    return table


def _year_carry_table(first_steps: dict[int, int]) -> dict[int, int]:
    """Whole years between the start month and the month reached at the first step."""
    return {key: (key // 100 - 1 + k * (key % 100)) // 12 for key, k in first_steps.items()}


# First step reaching a month of at most 30 days, and the first February.
_SHORT_MONTH_STEP = _first_step_table({2, 4, 6, 9, 11})
_FEBRUARY_STEP = _first_step_table({2})
_FEBRUARY_YEAR_CARRY = _year_carry_table(_FEBRUARY_STEP)


def _lookup(table: dict[int, int], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv]), key)


def _clamp_steps(t: DataFrame) -> DataFrame:
    """Add the first steps at which the running month length drops to 30, 29 and 28.

    The first month of at most 30 days and the first February come from
    small tables keyed by start month and step; the first 28-day February
    is that February, or the next one a year later when it falls in a leap
    year.  NULL means the schedule never reaches such a month.
    """
    key = F.month("settlement_date") * 100 + F.col("step_months")
    t = t.withColumns(
        {
            "_p30": _lookup(_SHORT_MONTH_STEP, key),
            "_p29": _lookup(_FEBRUARY_STEP, key),
            "_feb_year": F.year("settlement_date") + _lookup(_FEBRUARY_YEAR_CARRY, key),
        }
    )
    leap = _is_leap(F.col("_feb_year"))
    p28 = F.col("_p29") + F.when(leap, F.col("freq_per_year")).otherwise(F.lit(0))
    return t.withColumn("_p28", p28).drop("_feb_year")


def _sticky_day(k: Column) -> Column:
    """Day of month of schedule date k: the settlement day under the running clamp."""

    def cap(limit: int) -> Column:
        return F.when(k >= F.col(f"_p{limit}"), F.lit(limit)).otherwise(F.lit(31))

    return F.least(F.dayofmonth("settlement_date"), cap(30), cap(29), cap(28))


def _schedule_date(k: Column) -> Column:
    """Schedule date k (k >= 1) stepping from settlement with the sticky clamp."""
    ym = _month_index(F.col("settlement_date")) + k * F.col("step_months")
    return F.make_date(F.floor(ym / 12).cast("int"), (ym % 12 + 1).cast("int"), _sticky_day(k))


def with_cashflows(trades: DataFrame, pay_final_coupon: bool = False) -> DataFrame:
    """Add the schedule size and terms of every trade as scalar columns.

    Adds ``n_flows`` (number of payment dates), ``aligned`` (maturity exactly
    one step after the previous date) and ``final_cashflow``; coupons before
    the last date are ``coupon_amount``.  Everything is a closed-form
    expression of settlement, maturity and step, so pricing and yields never
    materialise a schedule; ``explode_cashflows`` produces the dated rows.
    """
    t = _clamp_steps(coupon_terms(trades))
    step = F.col("step_months")
    n_months = _month_index(F.col("maturity_date")) - _month_index(F.col("settlement_date"))
    # dates in earlier months than maturity, plus one in maturity's month if it is earlier in that month
    earlier_months = F.when(n_months >= 1, F.floor((n_months - 1) / step).cast("int")).otherwise(F.lit(0))
    same_month_k = (n_months / step).cast("int")
    same_month = (
        (n_months >= 1)
        & (n_months % step == 0)
        & (_sticky_day(same_month_k) < F.dayofmonth("maturity_date"))
    )
    before = earlier_months + F.when(same_month, F.lit(1)).otherwise(F.lit(0))
    t = t.withColumn("n_flows", (before + 1).cast("int"))
    prev_k = F.col("n_flows") - 1
    aligned = (F.col("n_flows") > 1) & (F.add_months(_schedule_date(prev_k), step) == F.col("maturity_date"))
    t = t.withColumn("aligned", aligned)
    face_only = F.col("aligned") & F.lit(not pay_final_coupon)
    c, face = F.col("coupon_amount"), F.col("face_value")
    return t.withColumn("final_cashflow", F.when(face_only, face).otherwise(c + face))


def pay_date(period: Column) -> Column:
    """Payment date of ``period`` (1-based) on a frame from ``with_cashflows``."""
    return F.when(period < F.col("n_flows"), _schedule_date(period)).otherwise(F.col("maturity_date"))


def payments_made(as_of: Column) -> Column:
    """How many payments of a frame from ``with_cashflows`` are due up to ``as_of``.

    Whole steps of months since settlement, less one if the last of them falls
    on a later day of that month; no schedule is built.
    """
    months = _month_index(as_of) - _month_index(F.col("settlement_date"))
    steps = F.floor(months / F.col("step_months")).cast("int")
    later = (months % F.col("step_months") == 0) & (_sticky_day(steps) > F.dayofmonth(as_of))
    coupons = F.least(steps - later.cast("int"), F.col("n_flows") - 1)
    return F.when(as_of >= F.col("maturity_date"), F.col("n_flows")).otherwise(F.greatest(coupons, F.lit(0)))


def cashflow(period: Column) -> Column:
    """Cash flow of ``period`` on a frame from ``with_cashflows``."""
    return F.when(period < F.col("n_flows"), F.col("coupon_amount")).otherwise(F.col("final_cashflow"))


def _annuity(m: Column, r: Column) -> Column:
    """sum_{t=1..m} (1 + r)^-t, accurate near r = 0 (expm1 / log1p form)."""
    return F.when(r == 0, m.cast("double")).otherwise(-F.expm1(-m * F.log1p(r)) / r)


def present_value(y: Column, f: Column, n: Column, coupon: Column, last: Column) -> Column:
    """Price at nominal yield ``y``: n-1 coupons then ``last``, in whole periods."""
    r = y / f
    return coupon * _annuity(n - 1, r) + last * F.exp(-n * F.log1p(r))


def _price_and_slope(y: np.ndarray, f: np.ndarray, n: np.ndarray, coupon: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``present_value`` over arrays, and how fast it falls as the yield rises."""
    r, m = y / f, n - 1
    log = np.log1p(r)
    annuity = np.where(r == 0, m, -np.expm1(-m * log) / r)
    # near r = 0, where the closed form cancels, a series of two terms
    near = -m * (m + 1) / 2 + r * m * (m + 1) * (m + 2) / 3
    far = (m * np.exp(-n * log) * r + np.expm1(-m * log)) / (r * r)
    slope = np.where(np.abs(r) < 1e-4, near, far)
    price = coupon * annuity + last * np.exp(-n * log)
    return price, (coupon * slope - last * n * np.exp(-(n + 1) * log)) / f


def _solved(f: np.ndarray, n: np.ndarray, coupon: np.ndarray, last: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The yields that price the flows to ``target``; NaN where none is in range or a value is missing."""
    flows = (f, n, coupon, last)
    with np.errstate(all="ignore"):
        lo, hi = np.full(len(f), YIELD_LO), np.full(len(f), YIELD_HI)
        # a price that is too large to be computed is above any target
        bracketed = ~(_price_and_slope(lo, *flows)[0] < target) & (_price_and_slope(hi, *flows)[0] <= target)
        for _ in range(BISECTION_STEPS):
            mid = (lo + hi) / 2
            above = ~(_price_and_slope(mid, *flows)[0] <= target)
            lo, hi = np.where(above, mid, lo), np.where(above, hi, mid)
        for _ in range(NEWTON_STEPS):
            price, slope = _price_and_slope(lo, *flows)
            gap = price - target
            lo = np.fmin(lo + np.where((gap > 0) & (slope < 0), -gap / slope, 0.0), hi)
    return np.where(bracketed, lo, np.nan)


def solve_yield(f: Column, n: Column, coupon: Column, last: Column, target: Column) -> Column:
    """Nominal annual yield (fraction) pricing the flows to ``target``; NULL if not in range.

    The price falls as the yield rises and is convex in it, so the root is
    unique.  ``BISECTION_STEPS`` halvings of [YIELD_LO, YIELD_HI] first shrink
    the bracket to about 0.01; Newton steps then start from the bracket's
    left end, where the price is above target: on a convex falling curve the
    tangent never crosses past the root, so the steps climb monotonically to
    it (and are capped at the right end), converging quadratically.  A batch
    of trades is solved at once with NumPy.
    """

    @F.pandas_udf("double")
    def solved(f: pd.Series, n: pd.Series, coupon: pd.Series, last: pd.Series, target: pd.Series) -> pd.Series:
        return pd.Series(_solved(*(v.to_numpy(dtype=float) for v in (f, n, coupon, last, target))))

    return solved(*(v.cast("double") for v in (f, n, coupon, last, target)))


def yield_to_maturity(flows: DataFrame, out: str = "ytm_pct") -> DataFrame:
    """Add ``out``: the yield in percent at which flows price to price + accrued interest."""
    y = solve_yield(
        F.col("freq_per_year").cast("double"),
        F.col("n_flows"),
        F.col("coupon_amount"),
        F.col("final_cashflow"),
        F.col("price") + F.col("accrued_interest"),
    )
    # + 0.0 folds a negative zero into 0.0
    return flows.withColumn(out, y * 100.0 + 0.0)


def price_at_yield(flows: DataFrame, yield_pct: Column, out: str = "model_price") -> DataFrame:
    """Add ``out`` = sum of cash flows discounted at ``yield_pct`` (NULL if 1 + y/f <= 0)."""
    base = F.col("_base")
    t = flows.withColumn("_base", 1.0 + yield_pct / 100.0 / F.col("freq_per_year"))
    pv = F.aggregate(
        F.sequence(F.lit(1), F.col("n_flows")),
        F.lit(0.0),
        lambda acc, k: acc + cashflow(k) / F.pow(base, k.cast("double")),
    )
    return t.withColumn(out, F.when(base > 0, pv)).drop("_base")


def explode_cashflows(flows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per scheduled payment: period_no, pay_date, cashflow, year, month.

    The generator only emits period numbers; dates and amounts are scalar
    expressions of the period, evaluated in whole-stage code.
    """
    keep = keep or ["trade_id"]
    scalars = ["settlement_date", "maturity_date", "step_months", "freq_per_year", "coupon_amount",
               "final_cashflow", "n_flows", "aligned", "_p30", "_p29", "_p28"]
    cols = list(dict.fromkeys([*keep, *scalars]))
    periods = flows.select(*cols, F.explode(F.sequence(F.lit(1), F.col("n_flows"))).alias("period_no"))
    k = F.col("period_no")
    out = periods.withColumns({"pay_date": pay_date(k), "cashflow": cashflow(k)})
    prev_month = F.date_format(pay_date(k - 1), "yyyy-MM")
    out = out.withColumns({"year": F.year("pay_date"), "month": F.date_format("pay_date", "yyyy-MM")})
    # 1 on a trade's first payment in a calendar month: counts paying trades without a distinct
    out = out.withColumn("first_in_month", F.when((k == 1) | (prev_month != F.col("month")), 1).otherwise(0))
    return out.select(*keep, F.col("period_no").cast("int"), "pay_date", "cashflow", "n_flows", "aligned",
                      "freq_per_year", "year", "month", "first_in_month")


def book_ladder(flows: DataFrame) -> DataFrame:
    """Inflow and paying-trade count per (book, month) from exploded flows."""
    return flows.groupBy("book", "month").agg(
        F.sum("cashflow").alias("inflow"), F.sum("first_in_month").cast("long").alias("n_trades")
    )


def book_rate_risk(yields: DataFrame, as_of: date, shifts: Sequence[int] = RATE_SHIFTS) -> DataFrame:
    """Worth of each book's outstanding trades at their own yields moved by each of ``shifts`` percentage points.

    ``yields`` comes from ``yield_to_maturity``.  Payments after ``as_of`` are
    discounted over whole periods from the next one on.  Their worth is a closed
    form of how many are left, so a trade is one row however long it runs, and a
    book of any size is summed in parts.  Trades whose discount factor would not
    be positive at the lowest shift are left out of every row.
    """
    day, f = F.lit(as_of), F.col("freq_per_year").cast("double")
    held = yields.where((F.col("settlement_date") <= day) & (day < F.col("maturity_date")))
    terms = ["book", "face_value", "freq_per_year", "coupon_amount", "final_cashflow", "ytm_pct"]
    # Kept, so that the yield is solved once and not in every expression that names it.
    held = checkpointed(held.select(*terms, (F.col("n_flows") - payments_made(day)).alias("left")))
    held = held.where(F.col("ytm_pct").isNotNull() & (1 + (F.col("ytm_pct") + min(shifts)) / (100 * f) > 0))

    def worth(shift: int) -> Column:
        rate = (F.col("ytm_pct") + shift) / 100
        return F.sum(present_value(rate, f, F.col("left"), F.col("coupon_amount"), F.col("final_cashflow")))

    books = held.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("face_value").alias("face_value"),
        worth(0).alias("unmoved"),
        F.array(*[F.struct(F.lit(s).alias("shift_pct"), worth(s).alias("market_value")) for s in shifts]).alias("shifts"),
    )
    rows = books.select("book", "n_trades", "face_value", "unmoved", F.inline("shifts"))
    change = F.try_divide(F.col("market_value"), F.col("unmoved")) * 100 - 100
    return rows.select("book", "shift_pct", "n_trades", "face_value", "market_value", change.alias("change_pct"))


def label_cashflows(exploded: DataFrame, pay_final_coupon: bool = False) -> DataFrame:
    """Add ``label``: 'Coupon', 'Principal' (aligned, face only) or 'Coupon + Principal'."""
    is_last = F.col("period_no") == F.col("n_flows")
    face_only = F.col("aligned") & F.lit(not pay_final_coupon)
    return exploded.withColumn(
        "label",
        F.when(~is_last, F.lit("Coupon"))
        .when(face_only, F.lit("Principal"))
        .otherwise(F.lit("Coupon + Principal")),
    )


def cumulative_cashflows(exploded: DataFrame) -> DataFrame:
    """Add ``cumulative``: running total of a trade's inflows by period."""
    w = Window.partitionBy("trade_id").orderBy("period_no").rowsBetween(Window.unboundedPreceding, 0)
    return exploded.withColumn("cumulative", F.sum("cashflow").over(w))


def period_label(pay_date: Column, freq_per_year: Column) -> Column:
    """'yyyy' for annual bonds, else 'yyyy-MM'."""
    return F.when(freq_per_year == 1, F.date_format(pay_date, "yyyy")).otherwise(F.date_format(pay_date, "yyyy-MM"))


def period_cashflows(exploded: DataFrame) -> DataFrame:
    """Inflows summed per (trade_id, period_label)."""
    return (
        exploded.withColumn("period_label", period_label(F.col("pay_date"), F.col("freq_per_year")))
        .groupBy("trade_id", "period_label")
        .agg(F.sum("cashflow").alias("amount"))
    )


def cashflow_ledger(trades_with_terms: DataFrame, periods: DataFrame) -> DataFrame:
    """Period inflows plus one buy row of ``-price`` per trade, numbered by label.

    The buy row's label follows the same year / month rule from the
    settlement date; it sorts first when it shares a label with an inflow.
    Accrued interest is not part of the buy row.  When both frames are dealt
    by trade in the same way, the payments stay where they are.
    """
    buys = trades_with_terms.select(
        "trade_id",
        period_label(F.col("settlement_date"), F.col("freq_per_year")).alias("period_label"),
        F.lit("buy").alias("kind"),
        (-F.col("price")).alias("amount"),
    )
    inflows = periods.select("trade_id", "period_label", F.lit("inflow").alias("kind"), "amount")
    rows = buys.unionByName(inflows)
    w = Window.partitionBy("trade_id").orderBy("period_label", F.when(F.col("kind") == "buy", 0).otherwise(1))
    return rows.withColumn("seq", F.row_number().over(w))


def ledger_labels(ledger: DataFrame, trades: DataFrame) -> DataFrame:
    """Describe each ledger row: buy leg (premium / discount / par), coupon or final payment."""
    t = trades.select("trade_id", "price", "face_value")
    last_seq = F.max("seq").over(Window.partitionBy("trade_id"))
    j = ledger.join(t, "trade_id")
    buy = (
        F.when(F.col("price") > F.col("face_value"), F.lit("🔴 Premium Buy"))
        .when(F.col("price") < F.col("face_value"), F.lit("🟢 Discount Buy"))
        .otherwise(F.lit("⚪ Par Buy"))
    )
    desc = (
        F.when(F.col("amount") < 0, buy)
        .when(F.col("seq") == last_seq, F.lit("Final Coupon + Principal"))
        .otherwise(F.lit("Coupon Payment"))
    )
    return j.withColumn("description", desc)


def purchase_class(price: Column, face: Column) -> Column:
    return (
        F.when(price < face, F.lit("Discount")).when(price > face, F.lit("Premium")).otherwise(F.lit("Par"))
    )


def purchase_sentence(klass: Column, ytm_pct: Column, accrued: Column) -> Column:
    """Explanatory sentence quoting yield and accrued interest; NULL for a missing or zero yield."""
    y = F.regexp_replace(grouped(ytm_pct, 2), ",", "")
    a = grouped(accrued, 2)
    tail = F.concat(F.lit("Accrued Interest: ₹"), a)
    text = (
        F.when(
            klass == "Discount",
            F.concat(F.lit("🟢 Discount — Higher YTM of "), y, F.lit("% due to lower entry price. "), tail),
        )
        .when(
            klass == "Premium",
            F.concat(F.lit("🔴 Premium — Lower YTM of "), y, F.lit("% due to higher entry price. "), tail),
        )
        .otherwise(F.concat(F.lit("🟡 Par — YTM matches coupon rate. "), tail))
    )
    return F.when(ytm_pct.isNotNull() & (ytm_pct != 0), text)


def yield_band(ytm_pct: Column) -> Column:
    """Gauge band of the yield: '0-5', '5-10', '10-20' (20 included), else NULL."""
    return (
        F.when((ytm_pct >= 0) & (ytm_pct < 5), F.lit("0-5"))
        .when((ytm_pct >= 5) & (ytm_pct < 10), F.lit("5-10"))
        .when((ytm_pct >= 10) & (ytm_pct <= 20), F.lit("10-20"))
    )


def cashflow_report(cumulative: DataFrame) -> DataFrame:
    """Cash flow and running total as rupee text with separators and no decimals."""
    return cumulative.withColumns(
        {"cashflow_text": rupees(F.col("cashflow")), "cumulative_text": rupees(F.col("cumulative"))}
    )
