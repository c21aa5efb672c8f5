"""Sale time parsing and UTC calendar fields.

Sale times are wall-clock texts written as ``M/d/yyyy H:mm`` with no zone and
are read as UTC. The calendar helpers work from the epoch second of a
timestamp, so dates, months and hours are the UTC ones whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and hour take one or two digits, the year four, the minutes two;
# one space between date and time and nothing before or after.
SALE_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"

# How each letter group of a time format is written: the field it gives and its shape.
_TIME_FIELDS = {
    "yyyy": ("year", r"(\d{4})"),
    "yy": ("short_year", r"(\d{2})"),
    "MM": ("month", r"(\d{2})"),
    "M": ("month", r"(\d{1,2})"),
    "dd": ("day", r"(\d{2})"),
    "d": ("day", r"(\d{1,2})"),
    "HH": ("hour", r"(\d{2})"),
    "H": ("hour", r"(\d{1,2})"),
    "h": ("half_day_hour", r"(\d{1,2})"),
    "mm": ("minute", r"(\d{2})"),
    "ss": ("second", r"(\d{2})"),
    "a": ("half", r"([AaPp][Mm])"),
}

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_time_is_valid(text) -> Column:
    """True when ``text`` is a real instant written in the sale time format."""
    return parse_sale_time(text).isNotNull()


def parse_sale_time(text) -> Column:
    """Parse sale time text to a timestamp, or null when it does not fit.

    Anything but the exact shape gives null (seconds, ISO dates, two-digit
    years, AM/PM, surrounding spaces, junk) and so do impossible dates such as
    2/30/2024 or an hour of 24. One regular expression checks the shape; the
    fields are then cut out with plain string functions and assembled as a UTC
    instant, which is cheaper than several regex extractions per row and does
    not depend on the session's time zone or date parser settings.
    """
    text = _col(text)
    date, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    month = F.substring_index(date, "/", 1)
    day = F.substring_index(F.substring_index(date, "/", 2), "/", -1)
    year = F.substring_index(date, "/", -1)
    hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    parts = [c.cast("int") for c in (year, month, day, hour, minute)]
    return F.when(
        text.rlike(SALE_TIME_PATTERN),
        F.try_make_timestamp(*parts, F.lit(0), F.lit("UTC")),
    )


def parse_time_as(text, time_format: str) -> Column:
    """Read ``text`` as wall-clock UTC time in exactly ``time_format``, or null when it doesn't fit.

    Formats are made of yyyy, yy (2000 to 2099), MM, M, dd, d, HH, H, h (1 to 12),
    mm, ss and a (AM or PM in any case); single letters take one or two digits,
    all other characters stand for themselves.
    """
    text, shape, fields = _col(text), "", []
    for part in re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", time_format):
        letters, other = part[0] + part[1], part[2]
        if other:
            shape += re.escape(other)
        elif letters in _TIME_FIELDS:
            name, pattern = _TIME_FIELDS[letters]
            fields.append(name)
            shape += pattern
        else:
            raise ValueError(f"unknown letters {letters!r} in time format {time_format!r}")
    shape = rf"^{shape}\z"
    found = {name: F.regexp_extract(text, shape, i) for i, name in enumerate(fields, 1)}
    number = {name: value.cast("int") for name, value in found.items() if name != "half"}
    year = number["year"] if "year" in number else number["short_year"] + 2000
    if "half_day_hour" in number:
        h = number["half_day_hour"]
        hour = F.when(h.between(1, 12), h % 12 + F.when(F.lower(found["half"]) == "pm", 12).otherwise(0))
    else:
        hour = number["hour"]
    parts = [year, number["month"], number["day"], hour, number["minute"], number.get("second", F.lit(0))]
    # a second of 60 would count as the next minute
    fits = text.rlike(shape) & (parts[-1] < 60)
    return F.when(fits, F.try_make_timestamp(*parts, F.lit("UTC")))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """``yyyy-MM`` label of a timestamp's UTC month, null for a null timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
