"""Event times as column expressions.

Times stay text of the form ``yyyy-MM-dd HH:mm:ss``: text order is time order,
and no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time() -> Column:
    """``requestdate`` with '/' read as '-'; NULL unless that is a valid date and time of the full form."""
    text = F.translate(F.col("requestdate"), "/", "-")
    return F.when(text.rlike(_FORM) & text.try_cast("timestamp_ntz").isNotNull(), text)


def seconds(time: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to an event time."""
    day = F.unix_date(F.substring(time, 1, 10).cast("date")).cast("long")
    hour, minute, second = (F.substring(time, start, 2).cast("long") for start in (12, 15, 18))
    return ((day * 24 + hour) * 60 + minute) * 60 + second
