"""Configurable size thresholds for broadcasting, skew handling and bucketing."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.landfall.broadcastBytes"
KEY_ROWS_SETTING = "spark.landfall.keyRows"
BUCKET_ROWS_SETTING = "spark.landfall.bucketRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20)))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is skewed. The 20,000 most skewed keys are split."""
    return int(spark.conf.get(KEY_ROWS_SETTING, "100000"))


def get_rows_per_bucket(spark: SparkSession) -> int:
    """Return the rows per bucket of a stored table. Small updates operate at bucket granularity."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, "1000000"))
