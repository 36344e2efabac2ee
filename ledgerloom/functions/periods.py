"""Accounting period expressions.

A period is the first day of an accounting month.  It is always built from
the month and year labels, never from a posting date: lines dated a few days
into the next month still belong to the month they are labelled with.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.money import strip

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _name_map(names) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(n), F.lit(i)) for i, n in enumerate(names, 1)))


def month_number(month: Column) -> Column:
    """1 to 12 for an exact full English month name, else null."""
    return _name_map(MONTH_NAMES)[month]


def month_number_loose(label: Column) -> Column:
    """Month number of a label naming a month in full, ignoring case and padding."""
    return _name_map(n.lower() for n in MONTH_NAMES)[F.lower(strip(label))]


def first_of_month(year: Column, month: Column) -> Column:
    """make_date(year, month, 1), null instead of an error for an impossible year or month."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def period_of(month: Column | str = "month", year: Column | str = "year") -> Column:
    """First day of the month named by a month label and a year; null for an unknown label."""
    m = F.col(month) if isinstance(month, str) else month
    y = F.col(year) if isinstance(year, str) else year
    return first_of_month(y, month_number(m))


def month_name(date: Column) -> Column:
    """Full English name of a date's month."""
    return F.date_format(date, "MMMM")


def quarter_label(month: Column | str = "month") -> Column:
    """'Q1' to 'Q4' from a month label; null for an unknown label."""
    m = F.col(month) if isinstance(month, str) else month
    n = month_number(m)
    return F.when(n.isNotNull(), F.concat(F.lit("Q"), F.ceil(n / F.lit(3)).cast("int")))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Pure calendar arithmetic, so the result does not depend on the session
    time zone (casting to a zoned timestamp would shift values across
    daylight-saving changes).
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long")
    fraction = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * 86_400_000_000 + seconds * 1_000_000 + fraction


def micros_to_ntz(us: Column | str) -> Column:
    """Inverse of ntz_micros."""
    u = F.col(us) if isinstance(us, str) else us
    day_us = F.lit(86_400_000_000)
    days = F.floor(u / day_us).cast("int")
    rest = u - days.cast("long") * day_us
    d = F.date_add(F.lit("1970-01-01").cast("date"), days)
    secs = ((rest % 60_000_000).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), (rest / 3_600_000_000).cast("int"),
                                ((rest / 60_000_000) % 60).cast("int"), secs)
