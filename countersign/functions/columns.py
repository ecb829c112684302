"""Column expressions used throughout the library.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.  Time
arithmetic works on epoch microseconds, which makes window boundaries and
dates independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: Column | str) -> Column:
    """Read a null string as the empty string, the way unset report fields read."""
    return F.coalesce(_col(c), F.lit(""))


def client_label(cluster_id: Column | str, client_type: Column | str,
                 topic: Column | str) -> Column:
    """Display label ``cluster:TYPE:topic``.

    A part that is empty drops its colon too, so a client with an empty
    cluster id reads ``CONSUMER:topic``.  Nulls read as empty.
    """
    cluster, kind, name = as_text(cluster_id), as_text(client_type), as_text(topic)
    return F.concat(
        F.when(cluster == "", F.lit("")).otherwise(F.concat(cluster, F.lit(":"))),
        F.when(kind == "", F.lit("")).otherwise(F.concat(kind, F.lit(":"))),
        name,
    )


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``.

    Windows are aligned to 1970-01-01T00:00Z and are half open,
    ``[start, start + length)``.
    """
    width = int(seconds) * MICROS_PER_SECOND
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((diff - F.pmod(diff, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")


def delivery_status(delta: Column | str) -> Column:
    """``under`` when records are missing, ``over`` when extra, else ``ok``."""
    d = _col(delta)
    return F.when(d < 0, F.lit("under")).when(d > 0, F.lit("over")).otherwise(F.lit("ok"))


def split_draw(record_id: Column | str, seed: int = 42) -> Column:
    """Pseudo-random number in [0, 1) drawn per record from its id.

    The first 32 bits of ``md5("<seed>:<record_id>")`` over 2^32: independent
    of key, value and position, and the same on every replay, so a restarted
    job routes each record the way it did before.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(record_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
