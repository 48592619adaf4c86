"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_LENGTH = 10
_SECONDS_PER_DAY = 86_400


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, returning null if it is missing or invalid.

    Any trailing time or time zone is ignored because the API reports the dam's local date.
    """
    parsed_date = F.substring(text, 1, ISO_DATE_LENGTH).try_cast("date")
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), parsed_date)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
