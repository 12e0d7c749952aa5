"""Lenient readers for text columns.

Raw extracts arrive as all-text columns with outer spaces, words where numbers
belong, decimal text in integer columns and several date layouts.  These
expressions read such text without raising under ANSI mode: anything that is
not a plain decimal number or a real calendar date becomes NULL.

Spark's own ``try_cast`` is not used alone because it accepts Java-only forms
such as ``7d`` (a double suffix) and because a direct string-to-int cast turns
``"8.0"`` into NULL.  Every expression here is a built-in Catalyst expression,
so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Outer white space is allowed.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The IEEE special values a double column may carry as text.
SPECIAL_DOUBLE_PATTERN = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"
# A leading calendar date yyyy-M-d, alone or followed by a space or a 'T'.
LEADING_DATE_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T]|$)"
# yyyy-M-d with an optional ' HH:mm:ss[.fraction]' and nothing else.
DATE_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{2}):(\d{2}):(\d{2})(\.\d+)?)?$"
# yyyy-MM-dd HH:mm:ss exactly.
STRICT_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"

_INT_MIN_EXCLUSIVE = -2147483649.0
_INT_MAX_EXCLUSIVE = 2147483648.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str, allow_special: bool = False) -> Column:
    """Text -> double.  Unreadable text is NULL.

    With ``allow_special`` the text ``NaN``/``Infinity`` (any case, optional
    sign) reads as the IEEE value, as a double column's writer may emit it.
    """
    c = _col(c)
    ok = c.rlike(NUMBER_PATTERN)
    if allow_special:
        ok = ok | c.rlike(SPECIAL_DOUBLE_PATTERN)
    return F.when(ok, c.try_cast("double"))


def to_finite_double(c: Column | str) -> Column:
    """Text -> double; NaN, infinite or unreadable text is NULL."""
    d = to_double(c)
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def to_int(c: Column | str) -> Column:
    """Text -> int, truncated toward zero.

    Accepts decimal text such as ``4.0`` or `` 7 `` and exponents such as
    ``1e2``.  Unreadable text, NaN and values beyond 32 bits become NULL.
    """
    d = to_double(c)
    return F.when((d > _INT_MIN_EXCLUSIVE) & (d < _INT_MAX_EXCLUSIVE), d.cast("int"))


def trim_spaces(c: Column | str) -> Column:
    """Removes outer U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c), F.lit(" "))


def normalize_code(c: Column | str) -> Column:
    """Trimmed and upper-cased code such as a region, status or supplier."""
    return F.upper(trim_spaces(c))


def leading_date(c: Column | str) -> Column:
    """The date ``yyyy-M-d`` at the start of the text.

    The date must stand alone or be followed by a space or ``T``; impossible
    dates such as ``2025-02-30`` and other layouts (``dd/MM/yyyy``) are NULL.
    One regular-expression pass extracts the date; a non-match gives an empty
    string, which the date reader turns into NULL.
    """
    return F.try_to_date(F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1), "y-M-d")


def _utc_instant(text: Column) -> Column:
    """Spark's own timestamp reader on text that carries its UTC offset."""
    return text.try_cast("timestamp")


def utc_timestamp(c: Column | str) -> Column:
    """Reads ``yyyy-M-d[ HH:mm:ss[.fraction]]`` as a UTC instant.

    A date alone means midnight.  The fraction is cut to microseconds and
    impossible dates or times are NULL.  The text is checked against the form
    once, then read with an explicit UTC offset, so the result does not depend
    on the session time zone.
    """
    c = _col(c)
    with_time = F.when(F.instr(c, " ") > 0, c).otherwise(F.concat(c, F.lit(" 00:00:00")))
    return F.when(c.rlike(DATE_TIME_PATTERN), _utc_instant(F.concat(with_time, F.lit("Z"))))


def strict_utc_timestamp(c: Column | str) -> Column:
    """Reads exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; else NULL."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIMESTAMP_PATTERN), _utc_instant(F.concat(c, F.lit("Z"))))


ISO_INSTANT_PATTERN = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
                       r"(Z|z|[+-]\d{2}:?\d{2})?$")


def iso_utc_timestamp(c: Column | str) -> Column:
    """Reads an ISO-8601 instant such as ``2025-01-01T01:37:02.869057Z``.

    Accepts a ``T`` or space separator, an optional fraction and a ``Z`` or
    ``+hh:mm`` offset (no offset means UTC).  Unreadable text is NULL.
    """
    c = _col(c)
    has_offset = c.rlike(r"(Z|z|[+-]\d{2}:?\d{2})$")
    text = F.when(has_offset, F.regexp_replace(c, "z$", "Z")).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_INSTANT_PATTERN), _utc_instant(text))
