"""Text normalisation and strict parsing of dates and timestamps held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

DATE_FORMAT = "yyyy-MM-dd"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
# A submission time as the survey tool writes it, e.g. 2024-11-09 11:10.
MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL and '' stays ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def strict_date(c: Column | str, dtype: DataType | None = None) -> Column:
    """The text as a date when it is a valid yyyy-MM-dd date, else NULL.

    A column that is already a date is passed through unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, DateType):
        return col
    return F.try_to_date(col.cast("string"), DATE_FORMAT)


def strict_minute_timestamp(c: Column | str, dtype: DataType | None = None) -> Column:
    """The text as a zone-free timestamp when it is a valid yyyy-MM-dd HH:mm, else NULL.

    ``try_to_timestamp`` decides validity (it is strict about the calendar);
    the zone-free value is then parsed only for valid text, so the result does
    not depend on the session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, TimestampNTZType):
        return col
    if isinstance(dtype, TimestampType):
        return col.cast("timestamp_ntz")
    text = col.cast("string")
    valid = text.rlike(MINUTE_PATTERN) & F.try_to_timestamp(text, F.lit(MINUTE_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(MINUTE_FORMAT)))


def looks_like_minute_timestamp(c: Column | str) -> Column:
    """True when the text has the shape yyyy-MM-dd HH:mm; NULL text is false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(MINUTE_PATTERN), F.lit(False))
