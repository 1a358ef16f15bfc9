"""Column expressions shared by every job.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing is evaluated in Python.
Timestamps are ``TIMESTAMP_NTZ`` throughout, so none of these expressions
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes that revenue reporting leaves out: 4 is a dispute, 6 a voided trip.
DISPUTED_OR_VOIDED = (4, 6)
# Code given to a trip whose payment type was not recorded.
UNKNOWN_PAYMENT = 5
# Code of a credit-card payment, the only kind whose tips are recorded.
CARD_PAYMENT = 1
# Text rendered for a NULL field inside the surrogate key.
NULL_KEY_TOKEN = "<null>"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: str | Column) -> Column:
    """Float or integer to ``bigint``, rounding half away from zero.

    A bare cast would truncate 2.5 to 2; rounding first gives 3 (and -3 for -2.5).
    """
    return F.round(col(c)).cast("bigint")


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a ``date``."""
    return F.trunc(F.to_date(col(ts)), "month")


def hour_start(ts: str | Column) -> Column:
    """The zoneless timestamp truncated to its hour, built from its own
    fields (``date_trunc`` would pass through the session time zone)."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def month_number(ts: str | Column) -> Column:
    """Month of year, 1 to 12."""
    return F.month(col(ts))


def duration_whole_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Elapsed whole minutes, truncated toward zero: 80 s is 1, -90 s is -1."""
    return F.timestamp_diff("MINUTE", col(pickup), col(dropoff))


def elapsed_seconds(pickup: str | Column, dropoff: str | Column) -> Column:
    """Elapsed whole seconds from pickup to drop-off (NULL if either is NULL)."""
    return F.timestamp_diff("SECOND", col(pickup), col(dropoff))


def duration_fractional_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Elapsed whole seconds divided by 60."""
    return elapsed_seconds(pickup, dropoff) / F.lit(60.0)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that is NULL for a zero or NULL divisor instead of raising."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def null_default(c: str | Column, default) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(col(c), F.lit(default))


def positive_fee(fee: str | Column) -> Column:
    """True for a fee above zero. NaN compares greater than every number in
    Spark, so it is excluded explicitly; NULL gives NULL, which filters out."""
    c = col(fee)
    return (c > 0) & ~F.isnan(c)


def trip_category(fee: str | Column = "airport_fee") -> Column:
    """``Airport`` for a positive airport fee, otherwise ``City`` (NULL and NaN included)."""
    return F.when(positive_fee(fee), F.lit("Airport")).otherwise(F.lit("City"))


def is_card(payment: str | Column = "payment_type") -> Column:
    return col(payment) == F.lit(CARD_PAYMENT)


def conditional_avg(cond: Column, value: str | Column) -> Column:
    """Mean of ``value`` over the rows meeting ``cond``; NULL if there are none."""
    return F.avg(F.when(cond, col(value)))


def conditional_sum(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over the rows meeting ``cond``; 0 when none do."""
    return F.sum(F.when(cond, col(value)).otherwise(F.lit(0.0)))


def conditional_count(cond: Column) -> Column:
    """Number of rows meeting ``cond``."""
    return F.count(F.when(cond, F.lit(1)))


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Quotient of two group totals (not a mean of row ratios); NULL for a zero total."""
    return safe_divide(numerator, denominator)


def surrogate_key(*fields: str | Column) -> Column:
    """32 lowercase hex characters identifying the given fields.

    Each field is cast to string (session-zone independent for ``TIMESTAMP_NTZ``),
    NULL is rendered as a fixed token because ``concat_ws`` would skip it, and
    the parts are joined by ``-`` before hashing with MD5.
    """
    parts = [F.coalesce(col(f).cast("string"), F.lit(NULL_KEY_TOKEN)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def file_month_parts(source_file: str | Column = "source_file") -> tuple[Column, Column]:
    """Year and month (integers) from the ``_tripdata_YYYY-MM`` part of a file name."""
    pattern = r"_tripdata_(\d{4})-(\d{2})"
    sf = _from_tripdata(source_file)
    return (
        F.regexp_extract(sf, pattern, 1).cast("int"),
        F.regexp_extract(sf, pattern, 2).cast("int"),
    )


def _from_tripdata(source_file: str | Column) -> Column:
    """The path from its first ``_tripdata_`` on, where the search for the month ends at once."""
    sf = col(source_file)
    return F.substr(sf, F.greatest(F.instr(sf, "_tripdata_"), F.lit(1)))


def in_file_month(ts: str | Column, source_file: str | Column = "source_file") -> Column:
    """True when the timestamp lies in the month that the file's name gives; NULL timestamps give NULL."""
    month = F.regexp_extract(_from_tripdata(source_file), r"_tripdata_(\d{4}-\d{2})", 1)
    return F.year(col(ts)) * 100 + F.month(col(ts)) == F.replace(month, F.lit("-"), F.lit("")).cast("int")


def service_from_file(source_file: str | Column = "source_file") -> Column:
    """Service name: the text before ``_tripdata`` in the last path element."""
    return F.regexp_extract(F.substring_index(col(source_file), "/", -1), r"^([^/]+)_tripdata", 1)


def literal_month_bounds(year: int, month: int) -> tuple[Column, Column]:
    """Literal NTZ bounds of a month, so Parquet can prune on them."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    lo = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{ny:04d}-{nm:02d}-01 00:00:00").cast("timestamp_ntz")
    return lo, hi


def month_date_literal(year: int, month: int) -> Column:
    return F.lit(f"{year:04d}-{month:02d}-01").cast("date")
