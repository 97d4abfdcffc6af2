"""Lenient number parsing of ranking text.

The ranking is published as text with dirty numbers.  A value is a
*lenient number* when, after stripping outer ASCII white space, it is an
optional sign followed by digits, or by digits (maybe none), '.', digits
(maybe none).  Its value is the integer part toward zero, so '1.9' gives 1,
'1.234' gives 1 (a thousands dot truncates silently) and '.' gives 0.
Anything else, or a value out of range for the target type, is bad (null).

All functions build JVM-side column expressions (no Python UDF), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]*"
LENIENT_NUMBER_PATTERN = "^" + _WS + r"([+-]?)(\d*)(\.\d*)?" + _WS + "$"

_TYPES = {32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# An integer with outer ASCII white space.
_PLAIN_PATTERN = "^" + _WS + r"[+-]?\d+" + _WS + "$"
# A lenient number written with a '.': rewritten to sign, '0', integer digits.
_DOTTED_PATTERN = "^" + _WS + r"([+-]?)(\d*)\.\d*" + _WS + "$"


def lenient_integer(c: Column | str, bits: int = 64) -> Column:
    """Integer part of a lenient number as int (bits=32) or bigint (bits=64); null if bad.

    Only text that is a plain integer (the common case) reaches the first cast,
    which then fails on numbers out of range alone: a failing cast costs far
    more than the regex, and blank texts are frequent.  Text without a '.' is
    then settled, so only text with a '.' is rewritten by one regex to sign, '0'
    and its integer digits; text the regex does not match keeps its '.', which
    the cast rejects.  Each regex appears once, so it runs only for the rows
    that reach it.
    """
    c = _col(c)
    typ = _TYPES[bits]
    plain = F.when(c.rlike(_PLAIN_PATTERN), c.try_cast(typ))
    dotted = F.when(F.instr(c, ".") > 0, F.regexp_replace(c, _DOTTED_PATTERN, r"$1\0$2").try_cast(typ))
    return F.coalesce(plain, dotted)


def is_lenient_integer(c: Column | str, bits: int = 64) -> Column:
    """True when the text is a lenient number in range; false for null or bad text."""
    return F.coalesce(lenient_integer(c, bits).isNotNull(), F.lit(False))


def is_truncating(c: Column | str, bits: int = 64) -> Column:
    """True for a valid lenient number written with a '.', whose fraction is dropped."""
    c = _col(c)
    return is_lenient_integer(c, bits) & (F.length(F.regexp_extract(c, LENIENT_NUMBER_PATTERN, 3)) > 0)


def decimal_comma_value(c: Column | str) -> Column:
    """Complaint index text such as '12,50' (outer spaces trimmed) as a double; null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^\d+,\d+$"), F.regexp_replace(t, ",", ".").try_cast("double"))


# DuckDB expressions of the same rules, used by the SQL statements that state
# what queries return.
def lenient_integer_sql(expr: str, bits: int = 64) -> str:
    typ = {32: "INTEGER", 64: "BIGINT"}[bits]
    ws = r"[ \t\n\x0B\f\r]*"
    pattern = "^" + ws + r"([+-]?)(\d*)(\.\d*)?" + ws + "$"
    return (
        f"(CASE WHEN regexp_matches({expr}, '{pattern}') "
        f"AND (length(regexp_extract({expr}, '{pattern}', 2)) > 0 "
        f"OR length(regexp_extract({expr}, '{pattern}', 3)) > 0) "
        f"THEN TRY_CAST(regexp_extract({expr}, '{pattern}', 1) || "
        f"CASE WHEN length(regexp_extract({expr}, '{pattern}', 2)) > 0 "
        f"THEN regexp_extract({expr}, '{pattern}', 2) ELSE '0' END AS {typ}) END)"
    )
