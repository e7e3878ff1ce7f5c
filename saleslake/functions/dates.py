"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_timestamp(value: Column | str, source_type: DataType = DateType()) -> Column:
    """A date (or ISO date text) as a zone-less timestamp at midnight.

    Text that is not a valid date stops the job instead of becoming NULL,
    whatever the session's ANSI setting.  NULL stays NULL.
    """
    c = _col(value)
    if isinstance(source_type, StringType):
        parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))
        checked = F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("not a valid date: "), c)),
        ).otherwise(F.to_date(parsed))
        return checked.cast(TimestampNTZType())
    return c.cast(DateType()).cast(TimestampNTZType())


def utc_day(value: Column | str) -> Column:
    """The calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(value)) / 86_400).cast("int"))


def calendar_year(value: Column | str) -> Column:
    return F.year(_col(value))


def calendar_month(value: Column | str) -> Column:
    return F.month(_col(value))
