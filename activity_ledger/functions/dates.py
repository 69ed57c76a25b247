"""Process-date handling.

A run's process date is configured as text.  Only ``YYYY-MM-DD`` naming a
real calendar date is accepted; anything else yields no date (as a Column)
or an error (when validating a run's argument up front).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def strict_date(text: Column | str) -> Column:
    """Date of ``text`` when it is exactly YYYY-MM-DD and a real date, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_date_text(text: Column | str) -> Column:
    """True when ``text`` is exactly YYYY-MM-DD naming a real date; NULL text is False."""
    return F.coalesce(strict_date(text).isNotNull(), F.lit(False))


def parse_process_date(value: str | _dt.date) -> _dt.date:
    """Validate a run's process date before anything is read or written."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"process date must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.fullmatch(value):
        raise ValueError(f"process date must be YYYY-MM-DD: {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"process date is not a calendar date: {value!r}") from exc


def date_column(value: str | _dt.date | Column) -> Column:
    """A DateType column for a validated process date, or the given Column."""
    if isinstance(value, Column):
        return value
    return F.lit(parse_process_date(value))
