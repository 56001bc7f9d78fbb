"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from logtide.functions.scalars import (
    PG_EPOCH_MICROS,
    bytes_pretty,
    floor_time,
    latency_ms,
    lsn_to_bytes,
    parse_instant,
    round_half_away,
    signed_be_bytes,
    text_or_unknown,
)

__all__ = [
    "PG_EPOCH_MICROS",
    "bytes_pretty",
    "floor_time",
    "latency_ms",
    "lsn_to_bytes",
    "parse_instant",
    "round_half_away",
    "signed_be_bytes",
    "text_or_unknown",
]
