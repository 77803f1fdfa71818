"""Lenient parsing of manually entered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railhouse.functions.times import CLOCK, DAY, FRACTION, YEAR

_YEAR_FIRST = rf"\A{YEAR}-\d\d?-\d\d?\z"
_DAY_FIRST = r"\A(\d\d?)\.(\d\d?)\.(\d{4})\z"
# UTC offset as +hh, +hhmm or +hh:mm, up to 18 hours.
_ANY_OFFSET = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"
_LOOSE_TIME = rf"\A({DAY}[T ]{CLOCK}(?:{FRACTION})?)(?:Z|({_ANY_OFFSET}))?\z"


def repair_code(text: Column) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def repair_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` or ``d.M.yyyy`` date, returning null for invalid input."""
    year_first = F.regexp_replace(F.trim(text), _DAY_FIRST, "$3-$2-$1")
    return F.regexp_extract(year_first, _YEAR_FIRST, 0).try_cast("date")


def repair_time(text: Column) -> Column:
    """Parse a timestamp to UTC, allowing a space for ``T`` and an optional fraction and offset."""
    local_time = F.regexp_extract(F.trim(text), _LOOSE_TIME, 1).try_cast(
        "timestamp_ntz"
    )
    source_tz = F.concat(F.lit("UTC"), F.regexp_extract(F.trim(text), _LOOSE_TIME, 2))
    return F.convert_timezone(source_tz, F.lit("UTC"), local_time)
