"""Calendar features of the model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.settings import DEFAULT_HOUR


def day_of_week(d: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6 (Spark's ``weekday``, not ``dayofweek``)."""
    return F.weekday(d).cast("int")


def month(d: Column | str) -> Column:
    return F.month(d).cast("int")


def noon() -> Column:
    """Point and grid forecasts score the hour 12."""
    return F.lit(DEFAULT_HOUR).cast("int")


def month_text(ts: Column | str) -> Column:
    """yyyy-MM text of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM")
