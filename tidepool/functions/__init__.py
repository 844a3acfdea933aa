"""Column-level functions: payload decoding, compact times and tokens."""
from tidepool.functions.times import display_time, parse_compact_time

__all__ = [
    
    "display_time", "parse_compact_time",
]
