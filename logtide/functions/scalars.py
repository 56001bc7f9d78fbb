"""Scalar column functions.

Each function builds a Column from built-in Spark expressions so that it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2000-01-01T00:00:00Z in microseconds since the Unix epoch: the origin of
# replication-protocol timestamps and of the reports' time buckets.
PG_EPOCH_MICROS = 946_684_800_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int = 2) -> Column:
    """Round a double as a decimal report does.

    The double is first rounded to 15 significant digits (which removes binary
    noise such as 29.194999999999986), then to ``digits`` decimals, half away
    from zero. NULL, NaN and infinities give NULL.
    """
    c = _col(c)
    as_text = F.format_string("%.14e", c)
    dec = as_text.try_cast("decimal(38,20)")
    return F.round(dec, digits).try_cast("double")


def parse_instant(c) -> Column:
    """Parse ISO-8601-like text to an instant; zoneless text means UTC.

    Accepts ' ' or 'T' between date and time, fractions of any length and
    offsets such as Z, +00, +01, +00:00 or -05:30. Empty or bad text gives NULL.
    """
    return F.try_to_timestamp(_col(c))


def latency_ms(observed, committed) -> Column:
    """Milliseconds from commit to observation at microsecond precision."""
    return (F.unix_micros(_col(observed)) - F.unix_micros(_col(committed))) / F.lit(1000.0)


def floor_time(c, seconds: int, origin_micros: int = PG_EPOCH_MICROS) -> Column:
    """Floor an instant to a multiple of ``seconds`` counted from ``origin``."""
    width = int(seconds) * 1_000_000
    shifted = F.unix_micros(_col(c)) - F.lit(origin_micros)
    floored = F.floor(shifted / F.lit(width)).cast("long") * F.lit(width) + F.lit(origin_micros)
    return F.timestamp_micros(floored)


def signed_be_bytes(c) -> Column:
    """Big-endian two's-complement bytes as decimal(38,0); NULL for none and for more than 8."""
    c = _col(c)
    n = F.octet_length(c)
    unsigned = F.conv(F.hex(F.substring(c, 1, 8)), 16, 10).cast("decimal(38,0)")
    first = F.conv(F.hex(F.substring(c, 1, 1)), 16, 10).cast("int")
    span = F.pow(F.lit(256), F.least(n, F.lit(8))).cast("decimal(38,0)")
    return F.when((n == 0) | (n > 8), F.lit(None).cast("decimal(38,0)")).when(
        first >= 128, unsigned - span
    ).otherwise(unsigned)


def lsn_to_bytes(c) -> Column:
    """A log position 'hi/lo' (hexadecimal, any case) as hi * 2^32 + lo."""
    c = _col(c)
    hi = F.conv(F.upper(F.split_part(c, F.lit("/"), F.lit(1))), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.upper(F.split_part(c, F.lit("/"), F.lit(2))), 16, 10).cast("decimal(20,0)")
    valid = c.rlike("^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}$")
    return F.when(valid, (hi * F.lit(4294967296) + lo).cast("decimal(20,0)"))


def bytes_pretty(c) -> Column:
    """Human-readable size: 'N bytes' under 10240, else kB/MB/GB/TB (1024 steps).

    The first unit whose value, rounded half up, is below 10240 is used; TB is
    the largest unit.
    """
    b = _col(c).cast("decimal(38,0)")
    expr = None
    units = [("kB", 1), ("MB", 2), ("GB", 3)]
    rounded = {name: F.round(b / F.lit(1024 ** p), 0).cast("decimal(38,0)") for name, p in units}
    tb = F.round(b / F.lit(1024 ** 4), 0).cast("decimal(38,0)")
    expr = F.when(b.isNull(), F.lit(None).cast("string")).when(
        F.abs(b) < 10240, F.concat(b.cast("string"), F.lit(" bytes"))
    )
    for name, _ in units:
        expr = expr.when(F.abs(rounded[name]) < 10240, F.concat(rounded[name].cast("string"), F.lit(f" {name}")))
    return expr.otherwise(F.concat(tb.cast("string"), F.lit(" TB")))


def text_or_unknown(c) -> Column:
    """The value as text, or 'unknown' when it is NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit("unknown"))
