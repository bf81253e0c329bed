"""Column expressions shared by the operators; all are built-in Spark SQL."""

from cellpulse.functions.text import (
    java_field_count, parse_int, parse_long, split_blanks, split_keep,
    strip_trailing_empty, trim_control,
)
from cellpulse.functions.times import (
    format_ntz, ntz_hour, ntz_seconds, packed_moves, parse_move_time, utc_day, utc_hour,
)
from cellpulse.functions.geo import (
    great_circle_km, round_half_up_4, travel_mode,
)

__all__ = [
    "java_field_count", "parse_int", "parse_long", "split_blanks", "split_keep",
    "strip_trailing_empty", "trim_control", "format_ntz", "parse_move_time",
    "utc_day", "utc_hour", "ntz_hour", "ntz_seconds", "packed_moves", "great_circle_km", "round_half_up_4", "travel_mode",
]
