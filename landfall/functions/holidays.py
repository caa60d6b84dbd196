"""Observed US federal holidays and business days, for any date and without a join.

Whether a date is a holiday depends only on its month, day and weekday, and on whether the holiday
existed yet. Each holiday can be observed on seven such combinations, so the check is a set lookup.
"""

from collections import defaultdict
from datetime import MINYEAR, date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# Fixed-date holidays: (month, day, first year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, MINYEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, MINYEAR),
    "Veterans Day": (11, 11, MINYEAR),
    "Christmas Day": (12, 25, MINYEAR),
}

# Holidays on the first given weekday on or after a date: (month, day, weekday, first year).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY, 1986),
    "Washington's Birthday": (2, 15, MONDAY, MINYEAR),
    "Memorial Day": (5, 25, MONDAY, MINYEAR),
    "Labor Day": (9, 1, MONDAY, MINYEAR),
    "Columbus Day": (10, 8, MONDAY, MINYEAR),
    "Thanksgiving Day": (11, 22, THURSDAY, MINYEAR),
}

# Weekdays on which a fixed holiday can be observed, each with its offset in days from the holiday.
_OBSERVANCE_OFFSETS = [
    *((weekday, 0) for weekday in range(MONDAY, FRIDAY + 1)),
    (FRIDAY, -1),
    (MONDAY, 1),
]


def _code(month: int, day: int, weekday: int) -> str:
    return str(month * 1000 + day * 10 + weekday)


def _codes_by_first_year() -> dict[int, list[str]]:
    codes = defaultdict(list)
    for month, day, first_year in FIXED_HOLIDAYS.values():
        for weekday, offset in _OBSERVANCE_OFFSETS:
            observed = date(2001, month, day) + timedelta(days=offset)
            codes[first_year].append(_code(observed.month, observed.day, weekday))
    for month, first_day, weekday, first_year in FLOATING_HOLIDAYS.values():
        codes[first_year] += [
            _code(month, day, weekday) for day in range(first_day, first_day + 7)
        ]
    return codes


def _is_holiday(column: str) -> str:
    code = f"month(`{column}`) * 1000 + day(`{column}`) * 10 + weekday(`{column}`)"
    return " OR ".join(
        f"({code} IN ({', '.join(codes)}) AND year(`{column}`) >= {first_year})"
        for first_year, codes in _codes_by_first_year().items()
    )


def holiday_flag(column: str) -> Column:
    """Return 1 for an observed holiday and 0 otherwise, including for null dates."""
    return expr(f"if({_is_holiday(column)}, 1, 0)")


def business_day_flag(column: str) -> Column:
    """Return 1 for a business day and 0 for weekends, observed holidays and null dates."""
    return expr(
        f"if(weekday(`{column}`) <= {FRIDAY} AND NOT ({_is_holiday(column)}), 1, 0)"
    )
