"""Input table schemas and the column groups shared across jobs."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LABEL = "country_destination"
USER_KEY = ("split", "id")
USER_DATES = ("date_account_created", "date_first_booking")
USER_CATEGORIES = (
    "gender",
    "signup_method",
    "language",
    "affiliate_provider",
    "first_affiliate_tracked",
    "first_browser",
)
ACTION_LABELS = ("action_type", "action_detail")
EVENT_CATEGORIES = ("action", *ACTION_LABELS, "device_type")

SESSIONS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("action_type", StringType()),
        StructField("action_detail", StringType()),
        StructField("device_type", StringType()),
        StructField("secs_elapsed", DoubleType()),
    ]
)

DELIVERED_SESSIONS = StructType(
    [
        StructField("row_id", LongType(), nullable=False),
        StructField("arrival_no", LongType(), nullable=False),
        StructField("delivery", StringType(), nullable=False),
        *SESSIONS,
    ]
)

TEST_USERS = StructType(
    [
        StructField("id", StringType(), nullable=False),
        StructField("date_account_created", DateType()),
        StructField("date_first_booking", DateType()),
        StructField("gender", StringType()),
        StructField("age", DoubleType()),
        StructField("signup_method", StringType()),
        StructField("signup_flow", IntegerType()),
        StructField("language", StringType()),
        StructField("affiliate_provider", StringType()),
        StructField("first_affiliate_tracked", StringType()),
        StructField("first_browser", StringType()),
    ]
)

TRAIN_USERS = StructType(
    [*TEST_USERS.fields, StructField(LABEL, StringType(), nullable=False)]
)

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", IntegerType(), nullable=False),
        StructField("line_text", StringType(), nullable=False),
    ]
)

WEIGHTS = StructType(
    [
        StructField("layer", IntegerType(), nullable=False),
        StructField("from_unit", IntegerType(), nullable=False),
        StructField("to_unit", IntegerType(), nullable=False),
        StructField("weight", DoubleType(), nullable=False),
    ]
)

TABLES = {
    "sessions": SESSIONS,
    "late_sessions": SESSIONS,
    "session_deliveries": DELIVERED_SESSIONS,
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "session_lines": EXPORT_LINES,
    "user_lines": EXPORT_LINES,
    "start_weights": WEIGHTS,
}
INPUT_TABLES = ("sessions", "train_users", "test_users")


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `SchemaMismatch` listing any expected columns that are missing or mistyped."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")
