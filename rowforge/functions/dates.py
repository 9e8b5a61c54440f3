"""Date and timestamp parsing that never raises.

Spark runs with ANSI mode on, so plain casts of bad text fail the job; these expressions return NULL
instead.  Timestamps are built as ``timestamp_ntz`` from their parts, so no session time zone (and no
daylight-saving gap) can move a parsed wall-clock time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats tried in order by the hire-date and landing parsers (month before day).
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "M/d/yyyy")

# Formats tried in order for temporal landing columns and order dates.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy/MM/dd", "M/d/yyyy")

_DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First successful parse among ``formats`` as a DATE; impossible dates and other text give NULL."""
    value = _col(c)
    return F.coalesce(*[F.try_to_date(value, fmt) for fmt in formats])


def _parse_datetime_ntz(value: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(value, _DATETIME_PATTERN, i).cast("int")

    return F.when(
        value.rlike(_DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6).cast("decimal(16,6)")),
    )


def parse_timestamp(c, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """First successful parse among ``formats`` as ``timestamp_ntz``; anything else gives NULL.

    ``yyyy-MM-dd HH:mm:ss`` is matched exactly and assembled with ``try_make_timestamp_ntz``; date-only
    formats parse to a DATE and widen to midnight.
    """
    value = _col(c)
    attempts = []
    for fmt in formats:
        if fmt == "yyyy-MM-dd HH:mm:ss":
            attempts.append(_parse_datetime_ntz(value))
        else:
            attempts.append(F.try_to_date(value, fmt).cast("timestamp_ntz"))
    return F.coalesce(*attempts)
