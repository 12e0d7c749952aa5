"""DuckDB expressions that restate the readers of :mod:`shopsight.functions.parsing`.

The reference SQL kept beside each job is written for DuckDB over the raw
tables.  These builders spell out the same reading rules (plain decimal
numbers, truncation to 32-bit integers, leading calendar dates, date-times)
so the SQL states each rule independently of the Spark implementation.
"""

from __future__ import annotations

NUMBER_RE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
SPECIAL_RE = r"\s*[+-]?(?i:nan|inf|infinity)\s*"


def num(x: str) -> str:
    """Plain decimal text -> DOUBLE, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)")


def num_special(x: str) -> str:
    """Like :func:`num`, also reading NaN and infinities."""
    return (f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') OR regexp_full_match({x}, '{SPECIAL_RE}') "
            f"THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)")


def int32(x: str) -> str:
    """Number text truncated toward zero; NULL beyond 32 bits."""
    d = num(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def leading_date(x: str) -> str:
    """The yyyy-M-d date at the start of the text, alone or before a space or T."""
    return (f"(CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}([ T]|$)') "
            f"THEN TRY_CAST(regexp_extract({x}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1) AS DATE) END)")


def date_time(x: str) -> str:
    """yyyy-M-d with an optional ' HH:mm:ss[.fraction]' as a UTC instant."""
    return (f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?') "
            f"THEN timezone('UTC', TRY_CAST({x} AS TIMESTAMP)) END)")


def strict_time(x: str) -> str:
    """Exactly yyyy-MM-dd HH:mm:ss as a UTC instant."""
    return (f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN timezone('UTC', TRY_CAST({x} AS TIMESTAMP)) END)")


# Unicode white space (the White_Space property), spelled out for RE2.
WHITE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
         r"\x{205F}\x{3000}]")


def squeezed(x: str) -> str:
    """Outer white space removed, inner runs collapsed to one space."""
    return (f"regexp_replace(regexp_replace({x}, '^{WHITE}+|{WHITE}+$', '', 'g'), "
            f"'{WHITE}+', ' ', 'g')")


def canonical(x: str, labels) -> str:
    """The form's spelling of a free-typed answer, ignoring case, else NULL."""
    arms = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)
    return f"(CASE lower({squeezed(x)}) {arms} END)"


def bounded_int(x: str, low=None, high=None) -> str:
    v = int32(x)
    if low is None:
        return v
    return f"(CASE WHEN {v} BETWEEN {low} AND {high} THEN {v} END)"


def space_trim(x: str) -> str:
    return f"trim({x}, ' ')"


def ordinal(x: str) -> str:
    return f"(CASE {x} WHEN 'No' THEN 0 WHEN 'Sometimes' THEN 1 WHEN 'Yes' THEN 2 END)"
