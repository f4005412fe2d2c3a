"""Time keys.

Buckets are kept as long epoch seconds while grouping and joining (cheap to
hash and compare) and turned into ``TIMESTAMP`` only at the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket widths in seconds, by grain name.
GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}

# Label format of the exported minute tables.
MINUTE_LABEL = "yyyy-MM-dd HH:mm"

# ISO-8601: a date, then perhaps a time, with or without seconds, and then
# perhaps a zone: Z or an offset in hours or in hours and minutes.
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_ISO_TIME = _DATE + r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?" + _ZONE + r"?)?\z"
_DATE_ONLY = _DATE + r"\z"
_NO_SECONDS = "(" + _DATE + r"[T ][0-9]{2}:[0-9]{2})(?![:0-9])"
_ZONED = r"[0-9]:[0-9]{2}.*" + _ZONE + r"\z"


def grain_seconds(grain: str | int) -> int:
    if isinstance(grain, int):
        return grain
    try:
        return GRAIN_SECONDS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(GRAIN_SECONDS)}") from None


def whole_seconds(epoch: Column | str) -> Column:
    """Epoch seconds (long or decimal, possibly fractional) floored to a long."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.floor(c).cast("long")


def bucket_start(epoch: Column | str, grain: str | int) -> Column:
    """Start of the UTC bucket holding ``epoch``, as long epoch seconds."""
    step = grain_seconds(grain)
    s = whole_seconds(epoch)
    return s - F.pmod(s, F.lit(step))


def bucket_ts(bucket_s: Column | str) -> Column:
    c = F.col(bucket_s) if isinstance(bucket_s, str) else bucket_s
    return F.timestamp_seconds(c)


def epoch_to_ts(epoch: Column | str) -> Column:
    """Epoch seconds, microseconds kept, as a timestamp."""
    c = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_micros((c * F.lit(1_000_000)).cast("long"))


def parse_utc_time(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp: an explicit offset is honoured, text
    without a zone means UTC, a date alone its midnight.  Anything
    unparseable or impossible (a 30 February), and a time without a date,
    gives null."""
    t = F.col(text) if isinstance(text, str) else text
    whole = F.when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00"))).otherwise(F.regexp_replace(t, _NO_SECONDS, "$1:00"))
    with_zone = F.when(t.rlike(_ZONED), whole).otherwise(F.concat(whole, F.lit("Z")))
    return F.when(t.rlike(_ISO_TIME), _try_cast_ts(with_zone))


def _try_cast_ts(c: Column) -> Column:
    return c.try_cast("timestamp")


def ts_to_epoch_decimal(ts: Column) -> Column:
    """Timestamp to epoch seconds as DECIMAL(20,6), microseconds kept."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")


def minute_label_to_ts(label: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm`` label read as a UTC minute."""
    t = F.col(label) if isinstance(label, str) else label
    return _try_cast_ts(F.concat(t, F.lit(":00Z")))


def minute_label_to_epoch(label: Column | str) -> Column:
    return F.unix_seconds(minute_label_to_ts(label))


def hour_label_to_ts(label: Column | str) -> Column:
    """A ``yyyy-MM-dd HH`` label read as a UTC hour."""
    t = F.col(label) if isinstance(label, str) else label
    return _try_cast_ts(F.concat(t, F.lit(":00:00Z")))
