"""Read and write submissions: `id,country` CSV with a header, where row order encodes the rank."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import explode, monotonically_increasing_id, row_number

from landfall.sources.store import Store

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_submission(predictions: DataFrame, store: Store) -> str:
    """Write one row per `id` and element of `countries`, an array sorted best first.

    Returns the output path, which is the same in every run and is replaced when `store` commits.
    A user's lines are exploded from a single row, so they stay contiguous and ordered without a
    shuffle or sort, provided the writer never splits them across files.
    """
    lines = predictions.select("id", explode("countries").alias("country"))
    return store.write_csv("submission", lines, maxRecordsPerFile=0, **_CSV_OPTIONS)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission as `id`, `rank`, `country`, deriving the rank from row order."""
    lines = spark.read.csv(
        path, "id string, country string", multiLine=True, **_CSV_OPTIONS
    )
    # Submissions contain no nulls, so any field parsed as null was written as an empty string.
    numbered_lines = lines.fillna("").withColumn("line", monotonically_increasing_id())
    rank = row_number().over(Window.partitionBy("id").orderBy("line"))
    return numbered_lines.select("id", rank.alias("rank"), "country")
