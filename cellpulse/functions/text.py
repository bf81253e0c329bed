"""Strict text-to-number parsing and field splitting.

Raw feeds carry numbers such as '011', '+5', '12x', '1e3', ' 7' or 'NaN'.
Spark's own casts are lenient (they trim blanks), so every numeric field is
first checked against "optional sign, then decimal digits" and only then cast
with ``try_cast``, which turns an out-of-range value into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by one or more decimal digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters from U+0000 to U+0020 at either end of a line.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# White space between the tokens of a line: space, tab, line feed, carriage return, form feed.
WHITE_SPACE = r"[ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c) -> Column:
    """64-bit integer if the text is a plain signed decimal in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c) -> Column:
    """32-bit integer if the text is a plain signed decimal in range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def trim_control(c) -> Column:
    """Remove characters up to U+0020 (blanks, tabs, CR, LF, ...) at both ends."""
    return F.regexp_replace(_col(c), CONTROL_EDGES, "")


def strip_trailing_empty(c, sep: str) -> Column:
    """Drop trailing separators so that a split has no trailing empty fields."""
    return F.regexp_replace(_col(c), "(" + _escape(sep) + r")+\z", "")


def split_keep(c, sep: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields."""
    return F.split(_col(c), _escape(sep), -1)


def java_field_count(c, sep: str) -> Column:
    """Number of fields once trailing empty fields are dropped.

    An empty line has one (empty) field; a line made only of separators has
    none, since all of its fields are trailing empty fields.
    """
    c = _col(c)
    stripped = strip_trailing_empty(c, sep)
    return (F.when(c == "", F.lit(1))
            .when(stripped == "", F.lit(0))
            .otherwise(F.size(split_keep(stripped, sep))))


def split_blanks(c) -> Column:
    """Tokens of a line split on runs of white space, edges ignored."""
    return F.split(F.regexp_replace(_col(c), rf"^{WHITE_SPACE}|{WHITE_SPACE}\z", ""), WHITE_SPACE, -1)


def _escape(sep: str) -> str:
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in sep)
