"""Column expressions for dates and calendar months.

Months are represented as *month numbers*, ``year * 12 + month - 1``, so that they can be grouped,
subtracted and used in range frames as plain integers. They are formatted only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_sub,
    floor,
    lit,
    lpad,
    regexp_extract,
    sequence,
    when,
)

from flatledger.functions.text import zero_pad

# Month format used by the sales service: YYYYMM.
YMD_PATTERN = "[1-9][0-9]{3}(?:0[1-9]|1[0-2])"

_DATE_PATTERN = r"\A[1-9]\d{3}-\d\d?-\d\d?\z"


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a four-digit year and month and day strings, or null if invalid."""
    date_str = concat(year.cast("string"), lit("-"), month, lit("-"), day)
    return regexp_extract(date_str, _DATE_PATTERN, 0).try_cast("date")


def month_number(date: Column | str) -> Column:
    """Convert a date to a month number."""
    return F.year(date) * 12 + F.month(date) - 1


def parse_ymd(text: Column) -> Column:
    """Parse a ``YYYYMM`` string into a month number, or null if it is malformed."""
    year = text.substr(1, 4).try_cast("int")
    month = text.substr(5, 2).try_cast("int")
    return when(text.rlike(rf"\A{YMD_PATTERN}\z"), year * 12 + month - 1)


def month_label(month: Column | str, separator: str = "-") -> Column:
    """Format a month number as ``YYYY-MM``, or as ``YYYYMM`` with an empty separator."""
    month_col = col(month) if isinstance(month, str) else month
    return concat(
        lpad(floor(month_col / 12).cast("string"), 4, "0"),
        lit(separator),
        lpad((month_col % 12 + 1).cast("string"), 2, "0"),
    )


def year_month_label(year: Column, month: Column) -> Column:
    """Format a stored year and month string as ``YYYY-MM``."""
    return concat_ws("-", year.cast("string"), zero_pad(month))


def month_range(start: Column, end: Column) -> Column:
    """Return the inclusive range of month numbers; empty if a bound is null or ``start > end``."""
    return when(start <= end, sequence(start, end)).otherwise(array())


def lookback_start(as_of: Column, days: Column | int) -> Column:
    """Return the first month to fetch for a refresh at ``as_of`` with a ``days``-day lookback."""
    return month_number(date_sub(as_of.cast("date"), days))
