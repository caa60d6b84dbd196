"""Ingest raw CSV exports, parsing valid lines into typed rows and quarantining invalid ones."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from landfall.operators.lookup import Lookup
from landfall.operators.multiline import merge_multiline_records, read_numbered_lines
from landfall.operators.profiling import union_with_source
from landfall.operators.records import (
    IS_HEADER_OR_BLANK,
    PARSE_STATUSES,
    infer_columns,
    parse_records,
)
from landfall.sources import files
from landfall.sources.buckets import BucketedTable
from landfall.sources.folding import append_and_compact
from landfall.sources.schemas import SESSIONS, TEST_USERS, TRAIN_USERS, USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import read_table, read_users

USER_COLUMNS = ("split", *TRAIN_USERS.names)
QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text", "reason")
USERS = BucketedTable("users", USER_KEY)
_QUARANTINED_USERS = BucketedTable("quarantine", ["line_id"])

Parser = Callable[[DataFrame], DataFrame]


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Parse exported event lines into typed columns and a parse status."""
    return parse_records(lines, SESSIONS)


def parse_user_lines(
    lines: DataFrame,
    parse: Callable[[DataFrame, StructType], DataFrame] = parse_records,
) -> DataFrame:
    """Parse user lines into typed columns and a parse status, choosing the schema by file name."""
    is_train = col("file_name").startswith("train")
    train = parse(lines.where(is_train), TRAIN_USERS).withColumn("split", lit("train"))
    test = parse(lines.where(~is_train), TEST_USERS).withColumn("split", lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


_PARSERS = {"session_lines": parse_session_lines, "user_lines": parse_user_lines}


def classify_lines(lines: DataFrame, parse: Parser) -> DataFrame:
    """Parse non-header, non-blank lines and set `outcome` to 'accepted' or 'quarantine'.

    The raw text is retained only for quarantined lines.
    """
    return parse(lines.where(f"NOT {IS_HEADER_OR_BLANK}")).withColumns(
        {
            "line_text": expr("if(reason IS NULL, NULL, line_text)"),
            "outcome": expr("if(reason IS NULL, 'accepted', 'quarantine')"),
        }
    )


def _merge_line_bitmaps(marks: DataFrame) -> DataFrame:
    return marks.groupBy("file_name", "block").agg(bit_or("bits").alias("bits"))


def load_exports(
    store: Store, lines: DataFrame, parse: Parser, columns: Sequence[str]
) -> None:
    """Incrementally load new lines into the store's `accepted` and `quarantine` tables.

    Lines are keyed by file name and line number, so replays and out-of-order arrivals are safe.
    The `loaded` table tracks them in 64-bit bitmaps and is committed together with the rows.
    """
    indexed = lines.selectExpr(
        "*", "shiftright(line_no, 6) AS block", "shiftleft(1L, line_no) AS bits"
    )
    if "loaded" in store:
        incoming_files = Lookup.build(
            lines.select("file_name").distinct(), ["file_name"]
        )
        loaded = _merge_line_bitmaps(
            incoming_files.join(store.read("loaded"), "left_semi")
        )
        joined = Lookup.build(loaded, ["file_name", "block"]).join(
            indexed, columns={"bits": "seen"}
        )
        indexed = joined.where("nvl(seen, 0) & bits = 0").drop("seen")

    tables = {"accepted": ["file_name", *columns], "quarantine": QUARANTINE_COLUMNS}
    store.route(
        classify_lines(indexed.select(*lines.columns), parse),
        col("outcome"),
        tables,
        append=True,
    )
    append_and_compact(
        store, "loaded", _merge_line_bitmaps(indexed), _merge_line_bitmaps
    )
    store.commit()


def ingest_sessions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported events and return all rows accepted into `output` so far."""
    store = Store(spark, output)
    lines = read_table(spark, data_dir, "session_lines")
    load_exports(store, lines, parse_session_lines, SESSIONS.names)
    return store.read("accepted")


def ingest_users_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load exported train and test users and return all rows accepted into `output` so far."""
    store = Store(spark, output)
    load_exports(
        store, read_table(spark, data_dir, "user_lines"), parse_user_lines, USER_COLUMNS
    )
    return store.read("accepted")


def load_event_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all event CSV files under `folder`, supporting multiline quoted fields.

    Write `accepted` and `quarantine` with each row's relative file path and line numbers, and
    return `accepted`. If a record is invalid or has an unterminated quote, only its first line is
    rejected and parsing resumes on the next line. There is no limit on file size.
    """

    def filter_valid(records: DataFrame) -> DataFrame:
        return materialize(parse_session_lines(records)).where("verdict = 'accepted'")

    records = merge_multiline_records(
        read_numbered_lines(spark, folder), len(SESSIONS), filter_valid
    )
    depth = len(
        [segment for segment in files.qualify_path(spark, folder).split("/") if segment]
    )
    segments_sql = "array_remove(split(url_decode(replace(file, '+', '%2B')), '/'), '')"
    relative_segments_sql = (
        f"slice(steps, least({depth + 1}, size(steps)), size(steps))"
    )
    with_paths = records.selectExpr("*", f"{segments_sql} AS steps").selectExpr(
        "*",
        f"array_join({relative_segments_sql}, '/') AS file_name",
        "line_no AS first_line",
    )
    tables = {
        "accepted": ["file_name", "first_line", "last_line", *SESSIONS.names],
        "quarantine": QUARANTINE_COLUMNS[1:],
    }
    store = Store(spark, output)
    classified = classify_lines(with_paths.drop("file", "steps"), parse_session_lines)
    store.route(classified, col("outcome"), tables)
    store.commit()
    return store.read("accepted")


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by parse status to identify bad files."""
    statuses = {
        name: parse(read_table(spark, data_dir, name)).select("file_name", "verdict")
        for name, parse in _PARSERS.items()
    }
    per_file = union_with_source(statuses, "source_table").groupBy(
        "source_table", "file_name"
    )
    return per_file.agg(
        expr("count(*) AS line_count"),
        *(
            expr(f"count_if(verdict = '{status}') AS {status}")
            for status in PARSE_STATUSES
        ),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column names and types from its header and all its values."""
    columns = {
        name: infer_columns(read_table(spark, data_dir, name)) for name in _PARSERS
    }
    return union_with_source(columns, "source_table")


def write_initial_users(store: Store, users: DataFrame) -> DataFrame:
    """Write the initial `users` table that exports are upserted into."""
    return USERS.write(store, users.withColumn("line_id", lit(None).cast("bigint")))


def upsert_user_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert each user's latest valid record and quarantine invalid lines.

    Each row stores its source `line_id`, so replays and out-of-order arrivals are safe. Only
    buckets containing changed rows are written. Return the changed rows.
    """
    key = list(USER_KEY)
    columns = store.read("users").columns
    classified = materialize(classify_lines(lines, parse_user_lines))

    accepted = classified.where("outcome = 'accepted'")
    latest_row = max_by(struct(*columns), "line_id").alias("row")
    latest = accepted.groupBy(*key).agg(latest_row).select("row.*")
    existing = USERS.near(store, accepted).where("line_id IS NOT NULL")
    applied = existing.selectExpr(*key, "line_id AS applied")
    newer = latest.join(applied, key, "left").where(
        "applied IS NULL OR line_id > applied"
    )
    changes = materialize(newer.drop("applied"))
    if not changes.isEmpty():
        USERS.upsert(store, changes)

    rejected = classified.where("outcome = 'quarantine'").select(*QUARANTINE_COLUMNS)
    if "quarantine" in store:
        rejected = rejected.join(
            _QUARANTINED_USERS.near(store, rejected), "line_id", "left_anti"
        )
    _QUARANTINED_USERS.append(store, rejected, fold=lambda df: df)
    return changes


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected users from the exports and return the stored user table.

    An empty `output` is first initialized from the user tables in `data_dir`.
    """
    store = Store(spark, output)
    if "users" not in store:
        write_initial_users(store, read_users(spark, data_dir))
        store.commit()
    upsert_user_lines(store, read_table(spark, data_dir, "user_lines"))
    store.commit()
    return store.read("users")
