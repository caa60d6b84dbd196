"""Calendar features derived from a user's sign-up and first booking dates."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, weekday

from landfall.functions.holidays import business_day_flag, holiday_flag
from landfall.sources.schemas import USER_DATES, USER_KEY
from landfall.sources.store import publish
from landfall.sources.tables import read_users

_PARTS = ("year", "month", "weekday")
_FLAGS = ("business_day", "holiday")
ACCOUNT_FEATURES = tuple(f"{feature}_account_created" for feature in _PARTS + _FLAGS)
BOOKING_FEATURES = tuple(f"{feature}_first_booking" for feature in _PARTS + _FLAGS)
DATE_PARTS = ACCOUNT_FEATURES[: len(_PARTS)] + BOOKING_FEATURES[: len(_PARTS)]


class NoBookingSentinel(NamedTuple):
    """Sentinel year and month for users with no booking, each one below the observed minimum."""

    year: int | None
    month: int | None

    @classmethod
    def fit(cls, users: DataFrame) -> Self:
        """Compute the sentinels from the booking dates. Both are None if there are no bookings."""
        sentinel_exprs = (
            f"min({part}(date_first_booking)) - 1" for part in cls._fields
        )
        return cls(*users.selectExpr(*sentinel_exprs).first())


def with_calendar_features(users: DataFrame, sentinel: NoBookingSentinel) -> DataFrame:
    """Replace both dates with their year, month, weekday, business-day flag and holiday flag.

    Monday is 0 for the account date and 1 for the booking date, where 0 means no booking.
    """
    account_date, booking_date = USER_DATES
    feature_exprs = [
        F.year(account_date),
        F.month(account_date),
        weekday(account_date),
        business_day_flag(account_date),
        holiday_flag(account_date),
        coalesce(F.year(booking_date), lit(sentinel.year)),
        coalesce(F.month(booking_date), lit(sentinel.month)),
        expr(f"nvl(weekday({booking_date}) + 1, 0)"),
        business_day_flag(booking_date),
        holiday_flag(booking_date),
    ]
    features = dict(
        zip(ACCOUNT_FEATURES + BOOKING_FEATURES, feature_exprs, strict=True)
    )
    return users.withColumns(features).drop(*USER_DATES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten calendar features for every user."""
    users = read_users(spark, data_dir).select(*USER_KEY, *USER_DATES)
    return with_calendar_features(users, NoBookingSentinel.fit(users))


def build_date_dimension(users: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest user date, with weekday and flags."""
    date_columns = ", ".join(USER_DATES)
    bound_exprs = (
        f"unix_date(min(least({date_columns})))",
        f"unix_date(max(greatest({date_columns}))) + 1",
    )
    start, end = users.selectExpr(*bound_exprs).first()
    days = users.sparkSession.range(start or 0, end or 0)
    return days.selectExpr("date_from_unix_date(int(id)) AS calendar_date").withColumns(
        {
            "weekday": weekday("calendar_date"),
            "holiday": holiday_flag("calendar_date"),
            "business_day": business_day_flag("calendar_date"),
        }
    )


def holiday_calendar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a date dimension so that other tools can use the same holidays as the features."""
    return publish(
        "calendar", build_date_dimension(read_users(spark, data_dir)), output
    )
