"""Clean and encode user profile fields, excluding activity features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from landfall import presets
from landfall.functions.scalars import bucket_with_null, clip_upper, nan_to_null, recode
from landfall.operators.encoding import sparse_one_hot
from landfall.operators.percentiles import column_percentiles
from landfall.operators.rare_values import collapse_rare_values, find_frequent_values
from landfall.operators.scaling import Bounds, column_bounds, min_max_scale
from landfall.sources.schemas import USER_CATEGORIES, USER_KEY
from landfall.sources.store import Store
from landfall.sources.tables import read_table, read_users

_RARE_RULES = {
    c: rule for c, rule in presets.RARE_RULES.items() if c in USER_CATEGORIES
}


def capped_age() -> Column:
    """Cap the age, since some users enter a year or a bogus value. NaN becomes null."""
    return clip_upper(nan_to_null("age"), presets.AGE_CAP)


def cap_and_impute_age(fill_value: float | None = presets.DEFAULT_AGE) -> Column:
    """Return the capped age, or `fill_value` where the age is missing."""
    return coalesce(capped_age(), lit(fill_value))


def age_group() -> Column:
    """Return the age bucket. Apply before imputation so that null ages keep their own bucket."""
    return bucket_with_null("age", presets.ADULT_AGE, presets.ADULT_AGE_EDGES)


def merge_mobile_browsers(users: DataFrame) -> DataFrame:
    """Recode all mobile browsers to a single category."""
    browser = recode("first_browser", presets.MOBILE_BROWSERS, presets.MOBILE)
    return users.withColumn("first_browser", browser)


def clean_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's capped age, imputed with the dataset median if null, and age bucket."""
    users = read_users(spark, data_dir).withColumn("age", capped_age())
    median = column_percentiles(users, ["age"], [50]).select("value").scalar()
    return users.select(
        *USER_KEY, coalesce("age", median).alias("age"), age_group().alias("age_group")
    )


def collapse_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's browser, provider and language, with rare categories collapsed."""
    users = merge_mobile_browsers(read_users(spark, data_dir)).select(
        *USER_KEY, *_RARE_RULES
    )
    return collapse_rare_values(
        users, _RARE_RULES, find_frequent_values(users, _RARE_RULES, users.count())
    )


def one_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the raw categorical user fields in sparse form, keeping every level."""
    return sparse_one_hot(read_users(spark, data_dir), USER_CATEGORIES, USER_KEY)


def _clean_user_fields(users: DataFrame) -> DataFrame:
    return merge_mobile_browsers(users).withColumn("age", cap_and_impute_age())


def save_field_encoding(train_users: DataFrame, store: Store) -> None:
    """Compute and commit the frequent values and age bounds of the labelled users."""
    users = _clean_user_fields(train_users)
    store.facts["frequent"] = find_frequent_values(users, _RARE_RULES, users.count())
    store.facts["age_bounds"] = column_bounds(users, ["age"])["age"]
    store.commit()


def apply_field_encoding(users: DataFrame, store: Store) -> DataFrame:
    """Encode each user independently, using the encoding fitted by `save_field_encoding`."""
    collapsed = collapse_rare_values(
        _clean_user_fields(users), _RARE_RULES, store.facts["frequent"]
    )
    scaled = min_max_scale(collapsed, {"age": Bounds(*store.facts["age_bounds"])})
    return scaled.selectExpr("id", *_RARE_RULES, "age AS scaled_age")


def encode_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an encoding on the labelled users only, then apply it to new users."""
    store = Store(spark, output)
    save_field_encoding(read_table(spark, data_dir, "train_users"), store)
    new_users = read_table(spark, data_dir, "test_users")
    return apply_field_encoding(new_users, Store(spark, store.location))
