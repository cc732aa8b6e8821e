"""Calendar arithmetic on timezone-naive timestamps.

``date_format`` and ``timestamp_diff`` convert their input using the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion. Days and months
are represented as ordinals, so offsets are subtractions and calendars are integer sequences.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    extract,
    lit,
    make_date,
    make_dt_interval,
    month,
    substring,
    unix_date,
    year,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the local time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def full_days_between(start: Column | str, end: Column | str) -> Column:
    """Count complete 24-hour periods between two timestamps, so 23:00 to 01:00 gives 0."""
    return extract(lit("DAY"), _to_column(end) - _to_column(start)).cast("long")


def add_days(timestamp: Column | str, days: int) -> Column:
    """Shift a timestamp by ``days`` 24-hour periods, backwards if ``days`` is negative."""
    return _to_column(timestamp) + make_dt_interval(lit(days))


def day_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to days since the Unix epoch, inverted by ``F.date_from_unix_date``."""
    return unix_date(_to_column(timestamp).cast("date"))


def month_number(timestamp: Column | str) -> Column:
    """Convert a timestamp, date or ``yyyy-MM`` label to months since year 0."""
    date = _to_column(timestamp).cast("date")
    return year(date) * 12 + month(date) - 1


def month_start(month_num: Column | str) -> Column:
    """Return the first day of the month for a month number."""
    months = _to_column(month_num)
    return make_date((months / 12).cast("int"), months % 12 + 1, lit(1))


def month_end(month_num: Column | str) -> Column:
    """Return 23:59:59 on the last day of the month for a month number."""
    return month_start(_to_column(month_num) + 1).cast("timestamp_ntz") - expr(
        "INTERVAL 1 SECOND"
    )


def year_month(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring(_to_column(timestamp).cast("date").cast("string"), 1, 7)


def month_label(month_num: Column | str) -> Column:
    """Format a month number as ``yyyy-MM``."""
    return year_month(month_start(month_num))
