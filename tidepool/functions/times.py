"""Compact transfer times (``yyyyMMddHHmmssSSS``, UTC) and their display.

Spark's parser cannot read the compact pattern directly, so a dot is put
before the milliseconds. A value is valid only when it is exactly 17 ASCII
digits naming a real instant; the round trip back to the compact text rejects
anything the lenient parser would otherwise accept. All functions assume the
session time zone is UTC (see ``tidepool.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the transfer time text, its parse form and its display form.
COMPACT_TIME_FORMAT = "yyyyMMddHHmmssSSS"
DOTTED_TIME_FORMAT = "yyyyMMddHHmmss.SSS"
DISPLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
COMPACT_TIME_PATTERN = r"^[0-9]{17}$"

REASON_NULL_TIME = "null time"
REASON_BAD_TIME = "unparsable time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_time(text: Column | str) -> Column:
    """Timestamp of a compact time text, or null when it is not valid."""
    t = _col(text)
    dotted = F.concat(F.substring(t, 1, 14), F.lit("."), F.substring(t, 15, 3))
    ts = F.try_to_timestamp(dotted, F.lit(DOTTED_TIME_FORMAT))
    return F.when(t.rlike(COMPACT_TIME_PATTERN)
                  & (F.date_format(ts, COMPACT_TIME_FORMAT) == t), ts)


def compact_time_problem(text: Column | str) -> Column:
    """Why a compact time does not parse; null when it does."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit(REASON_NULL_TIME))
            .when(parse_compact_time(t).isNull(), F.lit(REASON_BAD_TIME)))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch, truncated."""
    return F.unix_millis(_col(ts))


def display_time(ts: Column | str, fmt: str = DISPLAY_TIME_FORMAT) -> Column:
    """UTC display text of a timestamp."""
    return F.date_format(_col(ts), fmt)


def window_start_of(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    step = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))
