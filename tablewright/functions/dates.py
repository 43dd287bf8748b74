"""Calendar dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_calendar_date(col: Column | str) -> Column:
    """DATE for text 'YYYY-MM-DD' naming a real day; null for anything else.

    Null text, other layouts and impossible days such as '0000-00-00' or
    '2017-02-30' all give null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
