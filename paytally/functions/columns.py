"""Column expressions used across the jobs.

Everything here is a composition of built-in ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.schemas import MONEY, OPS

# 8-4-4-4-12 lower-case hexadecimal, the shape of a payment key.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
# Processor settlement time: seconds precision, an optional trailing Z, UTC.
SETTLED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$"
SETTLED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# A change-log time: a full date, then optionally a time and an offset.
CDC_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
# A decimal comma: digits, a comma, one or two digits.
COMMA_DECIMAL_PATTERN = r"^(-?\d+),(\d{1,2})$"
# A valid file amount: optional minus, digits, optionally a point and 1-2 digits.
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?$"
# A dated processor file.
DATED_FILE_PATTERN = r"^settlement_(\d{4}-\d{2}-\d{2})\.csv$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_true(c: Column) -> Column:
    """A predicate where null counts as false."""
    return F.coalesce(c, F.lit(False))


def cdc_time(c: str | Column) -> Column:
    """Parse a change-log time string to a timestamp; null when unparsable.

    ISO 8601 text with an offset (``2026-03-06T09:48:55+00:00``) is read by
    Spark's native timestamp cast, several times faster than a pattern
    parser; text without an offset is read in the session zone, which every
    job pins to UTC.  The shape is checked first, because the cast also takes
    a bare year, and a bare time as one of today.
    """
    text = F.trim(col(c))
    return F.when(text.rlike(CDC_TIME_PATTERN), text.try_cast("timestamp"))


def op_rank(c: str | Column = "Op") -> Column:
    """Order of operations that share a change time: I < U < D."""
    c = col(c)
    return F.when(c == "I", 0).when(c == "U", 1).when(c == "D", 2).otherwise(-1)


def is_known_op(c: str | Column = "Op") -> Column:
    return col(c).isin(OPS)


def payment_key(c: str | Column) -> Column:
    """Trimmed, lower-cased payment key."""
    return F.lower(F.trim(col(c)))


def is_payment_key(c: Column) -> Column:
    return c.rlike(UUID_PATTERN)


def merchant_code(c: str | Column) -> Column:
    """Trimmed, upper-cased merchant code; never re-padded."""
    return F.upper(F.trim(col(c)))


def money_from_double(c: str | Column) -> Column:
    """A double amount to decimal(18,2), rounded half-up on its shortest text.

    Non-finite values give null.
    """
    c = col(c)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c.try_cast(MONEY))


def run_id_of(d: str | Column) -> Column:
    """yyyyMMdd of a date as a bigint; stable across reruns of that date."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_of(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(d), "month")


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the names of failed checks, in the order given.

    Each check is ``(ok, name)``; an ``ok`` that is null counts as a failure.
    """
    return F.array_compact(F.array(*[F.when(~is_true(ok), F.lit(name)) for ok, name in checks]))


def safe_rate(num: Column, den: Column, places: int = 6) -> Column:
    """num / den as a double rounded to ``places``; null when den is 0."""
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), places)


def money_text(c: str | Column) -> Column:
    """A decimal amount as text with a point and two decimals; null as empty."""
    return F.coalesce(col(c).cast(MONEY).cast("string"), F.lit(""))
