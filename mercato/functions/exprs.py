"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every white-space character the trimming and blank checks remove: ASCII
# controls 9-13, space, no-break space, ogham space, the en quad to hair space
# run, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space and the byte order mark.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)


def ts_lit(value) -> Column:
    """A timestamp_ntz literal from a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast(T.TimestampNTZType())


def date_lit(value) -> Column:
    """A date literal from a date or ISO text."""
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    return F.lit(text[:10]).cast(T.DateType())


def to_date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime_value(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def in_day_range(col: Column, day_from, day_to) -> Column:
    """``col`` lies in the inclusive calendar-day range, as a sargable range test."""
    start = to_date_value(day_from)
    end = to_date_value(day_to) + dt.timedelta(days=1)
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def money_sum(col: Column) -> Column:
    """Exact decimal sum that reports 0.00 over no rows."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0.00")).cast(T.DecimalType(20, 2)))


def round_half_ceiling(col: Column) -> Column:
    """Round to a whole number with halves toward positive infinity."""
    return F.floor(col + F.lit(Decimal("0.5")))


def unicode_trim(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """Null, or empty once all white space is removed."""
    return col.isNull() | (F.char_length(unicode_trim(col)) == 0)


def is_missing(col: Column) -> Column:
    """Null or the empty string; white space alone counts as given."""
    if_text = col.cast(T.StringType())
    return col.isNull() | (if_text == F.lit(""))


def full_match(col: Column, pattern: str) -> Column:
    """The whole value matches ``pattern`` (a trailing newline never passes)."""
    body = pattern[1:] if pattern.startswith("^") else pattern
    body = body[:-1] if body.endswith("$") else body
    return col.rlike(rf"\A(?:{body})\z")


def like_contains(col: Column, text: str) -> Column:
    """Case-insensitive substring test where '%' and '_' in ``text`` act as wildcards."""
    escaped = text.replace("\\", "\\\\")
    return col.ilike(f"%{escaped}%")


def month_label(col: Column) -> Column:
    """'Jul 2023' for a date or time."""
    return F.date_format(col, "MMM yyyy")


def day_label(col: Column) -> Column:
    """'Jul 4, 2024' for a date or time."""
    return F.date_format(col, "MMM d, yyyy")


def first_image_url(images: Column) -> Column:
    """URL of the first decoded image, null when there is none."""
    return F.try_element_at(images, F.lit(1)).getField("url")
