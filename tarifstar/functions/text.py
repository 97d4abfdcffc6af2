"""Text rules: the header rule, case folding and fee-type normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifstar.schema import CURRENCY_FEE_TYPE

# Characters the header rule keeps: ASCII letters, digits, space, newline and '.'.
_HEADER_DROP = re.compile(r"[^A-Za-z0-9 \n.]")
HEADER_DROP_PATTERN = r"[^A-Za-z0-9 \n.]"


class HeaderError(ValueError):
    """Raised when header names are empty or collide after the header rule."""


def normalize_header(name: str) -> str:
    """Header rule for one column name.

    In order: delete every character except ASCII letters, digits, space,
    newline and '.'; turn each space into '_'; upper-case; replace each
    non-overlapping '__', left to right, by '_' once.  Accented letters are
    deleted, not transliterated ('Índice' gives 'NDICE'), and existing
    underscores are deleted ('_c14' gives 'C14').
    """
    return _HEADER_DROP.sub("", name).replace(" ", "_").upper().replace("__", "_")


def positional_name(raw: str, position: int) -> str:
    """Name Spark's CSV reader gives a header field: '_c<i>' when the field is empty."""
    return raw if raw != "" else f"_c{position - 1}"


def normalize_headers(names: list[str]) -> list[str]:
    """Apply the header rule to a whole header and fail clearly on empty or colliding names."""
    out = [normalize_header(positional_name(n, i + 1)) for i, n in enumerate(names)]
    empty = [names[i] for i, n in enumerate(out) if n == ""]
    if empty:
        raise HeaderError(f"header fields {empty!r} give empty column names")
    seen: dict[str, str] = {}
    for raw, name in zip(names, out):
        if name in seen:
            raise HeaderError(f"header fields {seen[name]!r} and {raw!r} both give column {name!r}")
        seen[name] = raw
    return out


def header_rule(c: Column) -> Column:
    """Column version of :func:`normalize_header`."""
    kept = F.regexp_replace(c, HEADER_DROP_PATTERN, "")
    return F.replace(F.upper(F.translate(kept, " ", "_")), F.lit("__"), F.lit("_"))


def fold_case(c: Column | str) -> Column:
    """Upper-case only: no trimming, no accent folding."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def fee_type(c: Column | str) -> Column:
    """Fee type upper-cased with outer space characters removed (tabs kept)."""
    return F.trim(F.upper(F.col(c) if isinstance(c, str) else c))


def is_currency_fee(c: Column | str) -> Column:
    """True when the fee type is a currency amount ('Real' in any case and spacing)."""
    return fee_type(c) == F.lit(CURRENCY_FEE_TYPE)


def trim_white(c: Column | str) -> Column:
    """Strip outer white space (space, tab, newline, carriage return, form feed)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def canonical_unit_text(text: str | None) -> str | None:
    """Canonical spelling of a charging unit: lower case, accents removed, spaces collapsed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.split())


@F.pandas_udf(T.StringType())
def canonical_unit(s: pd.Series) -> pd.Series:
    """Vectorised :func:`canonical_unit_text`; apply it to distinct spellings only."""
    return s.map(canonical_unit_text, na_action="ignore")


def fill_sentinel(c: Column | str, value: str = "-1") -> Column:
    """Replace null text with a sentinel member (kept as text, so no cast can fail)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(value))
