"""What tariff replies really contain, member by member, whatever the declared schema reads of it."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.schema import ITEM_FIELDS

DECLARED_MEMBERS = ["@odata.context", "cnpj", "value", "value/[]", *(f"value/[]/{member}" for _, member, _ in ITEM_FIELDS)]
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
#: Different members that a task counts before it passes them on.
_HELD_MEMBERS = 100_000


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def members_of(body: str | None) -> Counter:
    """Number of values for each (path, type) of one JSON object; none if the text is anything else."""
    try:
        # Only the types of numbers matter.
        whole = json.loads(body or "", parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return Counter()
    found, stack = Counter(), [("", whole)] if isinstance(whole, dict) else []
    while stack:
        path, value = stack.pop()
        inner = value.items() if isinstance(value, dict) else (("[]", v) for v in value)
        for name, member in inner:
            at = f"{path}/{name}" if path else name
            found[at, _TYPES[type(member)]] += 1
            if isinstance(member, (dict, list)):
                stack.append((at, member))
    return found


def _count_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    values, docs = Counter(), Counter()

    def rows() -> pd.DataFrame:
        # A name may hold half of a surrogate pair, which no table can store.
        listed = [(path.encode("utf-8", "replace").decode(), kind, n, docs[path, kind]) for (path, kind), n in values.items()]
        return pd.DataFrame(listed, columns=["member", "type", "n_values", "n_docs"])

    for batch in batches:
        for body in batch["body"]:
            found = members_of(body)
            values.update(found)
            docs.update(found.keys())
            if len(values) > _HELD_MEMBERS:
                yield rows()
                values.clear(), docs.clear()
    yield rows()


def member_inventory(docs: DataFrame) -> DataFrame:
    """Every member of the replies (``body``) that are one JSON object, per type, with its values and documents.

    ``member`` is the path from the outermost object, with ``[]`` for the elements of an
    array.  ``declared`` tells whether landing reads it.  Replies that aren't one complete
    object, or are nested too deeply to parse, are passed over.
    """
    counts = docs.select("body").mapInPandas(_count_members, "member string, type string, n_values bigint, n_docs bigint")
    totals = counts.groupBy("member", "type").agg(F.sum("n_values").alias("n_values"), F.sum("n_docs").alias("n_docs"))
    return totals.withColumn("declared", F.col("member").isin(DECLARED_MEMBERS))
