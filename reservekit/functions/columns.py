"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is kept exact to the cent.
MONEY = DecimalType(18, 2)


def _ntz_epoch() -> Column:
    """The Unix epoch as a zone-less timestamp; adding microseconds to it never
    consults the session time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount in dollars as exact ``decimal(18,2)``.

    The cast reads the shortest decimal form of the double, so a stored
    ``123.45`` becomes exactly ``123.45``.
    """
    return _col(c).cast(MONEY)


def cents_to_money(c: Column | str) -> Column:
    """Integer cents as exact ``decimal(18,2)`` dollars."""
    return (_col(c).cast(DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def round_money(c: Column | str) -> Column:
    """A double rounded half away from zero to the cent, as ``decimal(18,2)``."""
    return F.round(_col(c).cast("double"), 2).cast(MONEY)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double precision; null when ``den`` is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def to_utc(c: Column | str) -> Column:
    """An instant as a zone-less timestamp holding its UTC wall-clock time.

    Casting an instant to ``timestamp_ntz`` uses the session time zone; adding
    the instant's microseconds since the epoch to a zone-less epoch does not.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _ntz_epoch())


def anniversary(start: Column | str, k: Column | str | int) -> Column:
    """The k-th renewal date of ``start``, counted from the original date.

    ``add_months`` keeps the day of month where it exists and otherwise takes
    the month's last day, so 29 February renews on 28 February in common years
    and on 29 February again in leap years.
    """
    months = F.lit(12 * k) if isinstance(k, int) else _col(k) * F.lit(12)
    return F.add_months(_col(start), months.cast("int"))
