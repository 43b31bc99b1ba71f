"""Splitting raw event lines into key and event time.

A line holds a key, a separator of two spaces, and an event time.  The line is
split at two-space separators found left to right: the key is the text before
the first separator, exactly as written, and the time text runs from after it
up to the next separator or the end of the line.  Further fields are ignored.

The split uses ``instr`` and ``substring_index`` rather than a regex ``split``
so no array is built per line and the work stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventframe.functions.timeparse import parse_utc_time

SEPARATOR = "  "

# Reasons a line is set aside.
NO_SEPARATOR = "no_separator"
BAD_TIME = "bad_time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_key(value: Column | str) -> Column:
    """Text before the first separator; NULL when the line has none."""
    v = _col(value)
    return F.when(F.instr(v, SEPARATOR) > 0, F.substring_index(v, SEPARATOR, 1))


def line_time_text(value: Column | str) -> Column:
    """Text between the first separator and the next; NULL without a separator."""
    v = _col(value)
    pos = F.instr(v, SEPARATOR)
    rest = F.substr(v, pos + F.lit(len(SEPARATOR)))
    return F.when(pos > 0, F.substring_index(rest, SEPARATOR, 1))


def lacks_second_field(value: Column | str) -> Column:
    """Whether a line has no separator, or nothing but further separators after the first."""
    v = _col(value)
    rest = F.substr(v, F.instr(v, SEPARATOR) + F.lit(len(SEPARATOR)))
    return (F.instr(v, SEPARATOR) == 0) | (F.replace(rest, F.lit(SEPARATOR), F.lit("")) == "")


def parse_line_columns(value: Column | str = "value") -> dict[str, Column]:
    """Expressions for ``session_id``, ``time_text``, ``event_time`` and ``reason``.

    ``reason`` is NULL for a good line, ``'no_separator'`` when the line has no
    separator and ``'bad_time'`` when the time text is not a valid time.
    """
    key = line_key(value)
    text = line_time_text(value)
    event_time = parse_utc_time(text)
    reason = (
        F.when(F.instr(_col(value), SEPARATOR) == 0, F.lit(NO_SEPARATOR))
        .when(event_time.isNull(), F.lit(BAD_TIME))
    )
    return {"session_id": key, "time_text": text, "event_time": event_time, "reason": reason}
