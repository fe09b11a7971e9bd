"""Column expressions that read the free-form text of staged claim files.

Every function here maps Columns to a Column built only from Spark's own
expressions, so it stays inside whole-stage code generation and gives the same
answer whether ANSI mode is on or off (``try_cast`` never raises).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign and digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Plain money amount: optional sign, digits and an optional fraction, no symbols.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (blanks, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def first_int(c: Column | str) -> Column:
    """The first run of ASCII digits read as an int.

    ``'exp 50.9'`` gives 50 and ``'-30'`` gives 30; no digits, or a value beyond
    the int range, gives NULL.
    """
    return F.regexp_extract(_col(c), "[0-9]+", 0).try_cast("int")


def lenient_double(c: Column | str) -> Column:
    """Read text as a double the way staged counts are read.

    Surrounding whitespace is allowed; decimal notation with an optional
    exponent reads as its value, and the exact texts ``NaN``, ``Infinity`` and
    ``-Infinity`` read as those values. Anything else (``'1,204'``, ``'<11'``,
    ``'abc'``, ``'12d'``) is NULL.
    """
    t = strip_spaces(c)
    return (
        F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
        .when(t == "NaN", F.lit(float("nan")))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
    )


def truncate_int(d: Column | str) -> Column:
    """Truncate a double toward zero into an int; NaN, infinities and values
    beyond the int range give NULL."""
    d = _col(d)
    return F.when(~F.isnan(d), d.try_cast("int"))


def lenient_int(c: Column | str) -> Column:
    """Text read as a number (see :func:`lenient_double`) and truncated to int."""
    return truncate_int(lenient_double(c))


def round_half_up_int(d: Column | str) -> Column:
    """Round a double half away from zero (84.5 -> 85) into an int; NaN,
    infinities and values beyond the int range give NULL."""
    return truncate_int(F.round(_col(d), 0))


def money(c: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """A plain decimal amount such as ``'12.50'`` (surrounding whitespace allowed)
    as ``decimal(precision, scale)``; text such as ``'$12.50'`` is NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def whole_number(c: Column | str) -> Column:
    """Text holding only an optionally signed integer (surrounding whitespace
    allowed) as a bigint; anything else is NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL parts are skipped, so two
    NULLs give ``''``. Nothing is trimmed."""
    return F.concat_ws(" ", _col(first), _col(last))


def token_count(c: Column | str, sep: str = " ") -> Column:
    """Number of pieces when splitting at each literal ``sep``: the number of
    separators plus one, so ``''`` gives 1 and a doubled separator counts twice.
    NULL stays NULL."""
    return F.array_size(F.split(_col(c), re.escape(sep), -1)).cast("int")


def service_month_start(c: Column | str) -> Column:
    """First instant (UTC) of a ``'YYYY-MM'`` month, as a timestamp."""
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    return F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def service_month_end(c: Column | str) -> Column:
    """First instant (UTC) of the month after a ``'YYYY-MM'`` month, as a timestamp."""
    c = _col(c)
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 6, 2).try_cast("int")
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    return F.try_make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def month_index(c: Column | str) -> Column:
    """Months since year 0 for a ``'YYYY-MM'`` text, for calendar arithmetic."""
    c = _col(c)
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 6, 2).try_cast("int") - 1


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days (rounded down) from ``earlier`` to ``later``; negative when
    ``later`` comes first. Independent of the session time zone."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def luhn_npi_valid(c: Column | str) -> Column:
    """True when the text is exactly ten ASCII digits whose Luhn check over the
    card-issuer prefix ``80840`` followed by the ten digits passes.

    The check doubles every second digit from the right, starting with the
    second-to-last, and needs the digit sum to be a multiple of 10. The prefix
    contributes a constant 24, so only the ten digits are summed here.
    """
    c = _col(c)
    total = F.lit(24)
    for i in range(10):
        d = F.substring(c, i + 1, 1).try_cast("int")
        # Digit i (0-based from the left) is doubled when its distance from the
        # right end is odd, which holds for even i.
        total = total + (F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2) if i % 2 == 0 else d)
    return F.coalesce(c.rlike("^[0-9]{10}\\z") & (total % 10 == 0), F.lit(False))
