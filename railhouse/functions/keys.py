"""Surrogate key expressions for arrivals and departures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railhouse.functions.times import DAY, FEED_FORMATS
from railhouse.schemas import NATURAL_KEY, STOP_ID


def key_text() -> Column:
    """Concatenate the raw natural key values, separated by ``_``.

    Nulls are skipped and nothing is escaped, so different keys can collide. Stored IDs depend on
    this format, so it must not change.
    """
    return F.concat_ws("_", *NATURAL_KEY)


def stop_id() -> Column:
    """Return the SHA-1 hash of the key text as lowercase hex."""
    return F.sha1(key_text())


def _extract_first_date(text: Column) -> Column:
    return F.regexp_extract(text, DAY, 0).try_cast("date")


def key_day() -> Column:
    """Return the first date in the key text (almost always the scheduled date), or null.

    Unlike the parsed timestamp, it is identical for all rows with the same ID, even malformed ones.
    """
    return _extract_first_date(key_text())


def verified_key_date() -> Column:
    """Return a parsed row's key date if its key, in the feed's format, hashes to its ID, else null."""
    formatted_time = F.btrim(
        F.to_json(F.array("scheduled_time"), FEED_FORMATS), F.lit('["]')
    )
    formatted_columns = {
        "scheduled_time": F.when(F.isnotnull("scheduled_time"), formatted_time)
    }
    rebuilt_key = F.concat_ws(
        "_", *(formatted_columns.get(name, name) for name in NATURAL_KEY)
    )
    return F.when(
        F.sha1(rebuilt_key) == F.col(STOP_ID), _extract_first_date(rebuilt_key)
    )
