"""Zone-free time handling.

Epoch-millisecond stamps are turned into UTC days and hours with integer
arithmetic, so the session time zone never shifts a result. Move times in
trace text are parsed into TIMESTAMP_NTZ from their numeric fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# year-month-day hour:minute:second at the start of the text; fields may be
# unpadded and anything after the seconds is ignored.
MOVE_TIME_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond stamp."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms) -> Column:
    """Start of the UTC hour of an epoch-millisecond stamp, as TIMESTAMP_NTZ."""
    ms = _col(ms)
    day = utc_day(ms)
    hour_of_day = F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour_of_day,
                                F.lit(0), F.lit(0))


def ntz_from_ms(ms) -> Column:
    """The UTC second of an epoch-millisecond stamp, as TIMESTAMP_NTZ."""
    ms = _col(ms)
    day = utc_day(ms)
    second = F.pmod(F.floor(ms / F.lit(1000)), F.lit(86400)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(second / 3600).cast("int"),
                                F.floor(second % 3600 / 60).cast("int"), second % 60)


def ntz_hour(ts) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, without any time-zone step."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def ntz_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, zone-free."""
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + F.hour(ts) * 3600
            + F.minute(ts) * 60 + F.second(ts))


def parse_move_time(text) -> Column:
    """TIMESTAMP_NTZ from 'y-M-d H:m:s...', or NULL if a field is out of range.

    One regular-expression match isolates the date-time prefix; its six
    numbers come from a split, so the pattern runs once per value.
    """
    text = _col(text)
    prefix = F.regexp_extract(text, "(" + MOVE_TIME_PATTERN + ")", 1)
    parts = F.split(prefix, "[- :]", 6)
    y, mo, d, h, mi, s = [F.get(parts, i).try_cast("int") for i in range(6)]
    in_range = ((y >= 1) & (y <= 9999) & (mo >= 1) & (mo <= 12) & (d >= 1) & (d <= 31)
                & (h >= 0) & (h <= 23) & (mi >= 0) & (mi <= 59) & (s >= 0) & (s <= 59))
    return F.when((prefix != "") & in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


# The steps of packed_moves as one SQL expression: split the payload on ',',
# each piece on tabs, keep pieces with three fields, read the six numbers of
# the time prefix, and build the time only when every field is in range.
_PACKED_MOVES_SQL = """
transform(
  transform(
    filter(transform(split({payload}, ',', -1), p -> split(p, '\\t', -1)), f -> size(f) >= 3),
    f -> named_struct(
      'v', transform(split(regexp_extract(f[0], '{pattern}', 1), '[- :]', 6),
                     x -> try_cast(x AS INT)),
      'from_site', f[1], 'to_site', f[2])),
  m -> named_struct(
    'move_time',
      CASE WHEN size(m.v) = 6 AND m.v[0] BETWEEN 1 AND 9999 AND m.v[1] BETWEEN 1 AND 12
                AND m.v[2] BETWEEN 1 AND 31 AND m.v[3] BETWEEN 0 AND 23
                AND m.v[4] BETWEEN 0 AND 59 AND m.v[5] BETWEEN 0 AND 59
           THEN try_make_timestamp_ntz(m.v[0], m.v[1], m.v[2], m.v[3], m.v[4], m.v[5]) END,
    'from_site', m.from_site,
    'to_site', m.to_site))
"""


def packed_moves(payload: str = "payload") -> Column:
    """The usable moves of a trace payload as array<struct<move_time, from_site, to_site>>.

    The payload is split on ',', each piece on tabs; pieces with fewer than
    three fields are dropped and fields past the third ignored. move_time is
    NULL where the time text does not parse. Each step is one array
    transform, so every piece is split and matched exactly once; the whole
    expression is handed to Spark as one SQL text.
    """
    pattern = "(" + MOVE_TIME_PATTERN + ")"
    return F.expr(_PACKED_MOVES_SQL.format(payload=f"`{payload}`", pattern=pattern))


def format_ntz(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a whole-second TIMESTAMP_NTZ.

    A plain cast prints the wall-clock fields as they are; date_format
    would pass through the session time zone.
    """
    return _col(ts).cast("string")
