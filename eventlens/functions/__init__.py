"""Column expressions shared by the jobs (all built-in Spark functions)."""

from eventlens.functions.durations import duration_us
from eventlens.functions.hashing import java_string_hash
from eventlens.functions.numbers import strict_long, strict_int, json_integer
from eventlens.functions.text import space_tokens
from eventlens.functions.time import epoch_ms_to_ts, utc_day_of_ms, day_end_ms

__all__ = [
    "duration_us", "java_string_hash", "strict_long", "strict_int",
    "json_integer", "space_tokens", "epoch_ms_to_ts", "utc_day_of_ms",
    "day_end_ms",
]
