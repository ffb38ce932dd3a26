"""Calendar feature expressions over a DATE column.

All flags are INT 0/1 so they can be summed and averaged.  Weekday counts
Monday as 0 and Sunday as 6.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(cond: Column) -> Column:
    """A boolean condition as INT 0/1 (NULL stays NULL)."""
    return cond.cast("int")


def weekday(d: str | Column) -> Column:
    return F.weekday(_c(d))


def southern_season(month: Column) -> Column:
    """Southern-hemisphere season of a month number."""
    return (F.when(month.isin(12, 1, 2), "Summer")
            .when(month.isin(3, 4, 5), "Autumn")
            .when(month.isin(6, 7, 8), "Winter")
            .when(month.isNotNull(), "Spring"))


def is_back_to_school(d: str | Column) -> Column:
    """February 1-14 and August 1-7, ends included."""
    d = _c(d)
    m, dom = F.month(d), F.dayofmonth(d)
    return flag(((m == 2) & (dom <= 14)) | ((m == 8) & (dom <= 7)))


def is_shopping_holiday(d: str | Column) -> Column:
    """Black Friday (a Friday on Nov 22-28), Christmas Day, Mother's Day and
    Father's Day (a Sunday on May 8-14 or Aug 8-14)."""
    d = _c(d)
    m, dom, wd = F.month(d), F.dayofmonth(d), F.weekday(d)
    black_friday = (m == 11) & (wd == 4) & dom.between(22, 28)
    christmas = (m == 12) & (dom == 25)
    second_sunday = m.isin(5, 8) & (wd == 6) & dom.between(8, 14)
    return flag(black_friday | christmas | second_sunday)


PAYDAY_FLAG_NAMES = ("is_first_3_days", "is_day_1", "is_mid_month", "is_last_3_days",
                     "is_day_24_non_december")


def payday_flags(d: str | Column) -> dict[str, Column]:
    """Payday-cycle flags of a date, keyed by column name."""
    d = _c(d)
    dom, m = F.dayofmonth(d), F.month(d)
    month_len = F.dayofmonth(F.last_day(d))
    return {
        "is_first_3_days": flag(dom <= 3),
        "is_day_1": flag(dom == 1),
        "is_mid_month": flag(dom.between(14, 16)),
        "is_last_3_days": flag(dom > month_len - 3),
        "is_day_24_non_december": flag((dom == 24) & (m != 12)),
    }
