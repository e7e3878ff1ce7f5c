"""Text expressions.

Only the space character (U+0020) counts as padding: a country made of tabs
or no-break spaces is kept as written, which is how the lake's checks have
always treated text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only); NULL stays NULL."""
    return F.trim(_col(text), F.lit(" "))


def is_blank(text: Column | str) -> Column:
    """True for NULL, or for text that is empty once spaces are trimmed."""
    c = _col(text)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
