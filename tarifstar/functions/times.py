"""Dates and fetch times, computed without depending on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse text written exactly yyyy-MM-dd; other text or an impossible date gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_compact_stamp(ts: Column | str) -> Column:
    """Instant formatted yyyyMMdd_HHmmss in UTC, fractions of a second dropped."""
    secs = F.unix_seconds(_col(ts))
    day_secs = F.pmod(secs, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyyMMdd"),
        F.lit("_"),
        two(F.floor(day_secs / 3600)),
        two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)),
        two(F.pmod(day_secs, F.lit(60))),
    )


def parse_compact_stamp(text: Column | str) -> Column:
    """Read yyyyMMdd_HHmmss as a UTC instant; malformed text gives null."""
    t = _col(text)
    day = F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd")
    hh = F.substring(t, 10, 2).try_cast("int")
    mi = F.substring(t, 12, 2).try_cast("int")
    ss = F.substring(t, 14, 2).try_cast("int")
    ok = t.rlike(r"^\d{8}_\d{6}$") & (hh < 24) & (mi < 60) & (ss < 60)
    secs = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    return F.when(ok, F.timestamp_seconds(secs))


def file_name_fetch_time(file_name: Column | str) -> Column:
    """Fetch time written after the last '__' of a staged file name, read as UTC."""
    stamp = F.regexp_extract(_col(file_name), r"__(\d{8}_\d{6})(?:\.[^_]*)?$", 1)
    return parse_compact_stamp(stamp)


def as_utc_literal(at: datetime | str | None) -> Column:
    """A fixed instant as a timestamp literal (now when not given)."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        at = datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    micros = int(at.timestamp()) * 1_000_000 + at.microsecond
    return F.timestamp_micros(F.lit(micros))
