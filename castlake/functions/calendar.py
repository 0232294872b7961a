"""Broadcast calendar and date-label expressions (UTC).

Broadcast weeks run Monday 00:00 to the next Monday 00:00, half-open, and a
week belongs to the year and month of its Sunday.  The calendar is computed
from the timestamp itself, so no calendar table and no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_monday(ts: Column) -> Column:
    """The Monday on or before the UTC date of ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def broadcast_week(ts: Column) -> dict[str, Column]:
    """bcw_start, bcw_end (Sunday), bcm_year and bcm_month of ``ts``."""
    start = week_monday(ts)
    end = F.date_add(start, 6)
    return {"bcw_start": start, "bcw_end": end,
            "bcm_year": F.year(end), "bcm_month": F.month(end)}


def calendar_labels(d: Column, media: str = "TV") -> dict[str, Column]:
    """Day name, media and week / month / quarter / year labels of date ``d``."""
    monday = F.date_trunc("week", d).cast("date")
    return {
        "day_of_week": F.date_format(d, "EEEE"),
        "media": F.lit(media),
        "month_label": F.date_format(d, "yyyy-MM"),
        "quarter_label": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
        "week_label": F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"),
                               F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")),
        "year_label": F.date_format(d, "yyyy"),
    }


def partition_keys(ts: Column, week_rounding: str = "round") -> dict[str, Column]:
    """year, month, day, year_month, week_monday and week_within_month.

    week_within_month is ``(day - 1) / 7 + 1`` rounded to the nearest
    integer by default (weeks start on days 1, 5, 12, 19, 26); ``floor``
    gives plain seven-day blocks.
    """
    day = F.dayofmonth(ts)
    raw = (day - 1) / 7 + 1
    week = F.round(raw) if week_rounding == "round" else F.floor(raw)
    return {
        "year": F.year(ts), "month": F.month(ts), "day": day,
        "year_month": F.date_format(ts, "yyyy-MM"),
        "week_monday": week_monday(ts),
        "week_within_month": week.cast("int"),
    }


def billing_period(bcm_index: Column) -> dict[str, Column]:
    """Period text, first and last calendar day and month name of a
    ``YYYY.MM`` month index (2024.1 is October 2024); months outside 1 to 12
    give nulls."""
    year = F.floor(bcm_index)
    month = F.round((bcm_index - year) * 100).cast("int")
    valid = (month >= 1) & (month <= 12)
    first = F.make_date(year.cast("int"), F.when(valid, month), F.lit(1))
    return {
        "period": F.when(valid, F.format_string("%04d-%02d", year.cast("int"), month)),
        "first_day": F.when(valid, first),
        "last_day": F.when(valid, F.last_day(first)),
        "month_name": F.when(valid, F.date_format(first, "MMMM-yyyy")),
    }


def month_windows(start: Column, count: int) -> Column:
    """Array of ``count`` back-to-back (first, last) calendar-month windows
    starting with the month of ``start``."""
    first = F.trunc(start, "month")
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.struct(
        F.add_months(first, i).alias("first_day"), F.last_day(F.add_months(first, i)).alias("last_day")))
