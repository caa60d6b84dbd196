"""Build model inputs from user CSV exports using schema inference.

Column names come from each file's header, and a column is numeric if all its values are. Data is
processed in long format (`feature`, `text`) to support any number of arbitrarily named columns.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    map_filter,
    max_by,
    sort_array,
    struct,
    when,
)

from landfall.concurrency import run_concurrently
from landfall.functions.csv_fields import TYPE_PATTERNS, matches_sql
from landfall.operators.encoding import to_sparse_vector
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank
from landfall.operators.records import (
    parse_file_headers,
    parse_headed_records,
    read_lines,
)
from landfall.plans.ingestion import (
    QUARANTINE_COLUMNS,
    parse_user_lines,
    classify_lines,
)
from landfall.sources.schemas import LABEL, USER_DATES, USER_KEY
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import read_table

NON_FEATURE_COLUMNS = ("id", *USER_DATES, LABEL)


def validate_user_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Parse lines using their file's header and materialize the `classify_lines` result."""
    header_parser = partial(parse_headed_records, headers=headers)
    return materialize(
        classify_lines(lines, partial(parse_user_lines, parse=header_parser))
    )


def get_latest_users(classified: DataFrame, typed: Sequence[str]) -> DataFrame:
    """Return each user's latest accepted record: `typed` columns and a `known` map of the rest."""
    extras = map_filter(
        "record", lambda name, text: ~name.isin(*typed) & ~text.isin("", "NaN")
    )
    row = struct(
        *(name for name in typed if name not in USER_KEY), extras.alias("known")
    )
    users = classified.where("outcome = 'accepted'").groupBy(*USER_KEY)
    return materialize(
        users.agg(max_by(row, "line_id").alias("row")).select(*USER_KEY, "row.*")
    )


def _infer_roles(feature_values: DataFrame) -> Lookup:
    cast_sql = "try_cast(text AS double)"
    stats = feature_values.groupBy("feature").agg(
        expr(f"bool_and({matches_sql('text', TYPE_PATTERNS['double'])}) AS numeric"),
        expr(f"min({cast_sql}) AS minimum"),
        expr(f"max({cast_sql}) AS maximum"),
        expr("count(*) AS users"),
    )
    bounds = {name: when(col("numeric"), col(name)) for name in ("minimum", "maximum")}
    return Lookup.build(stats.withColumns(bounds), ["feature"], demand="users")


def _deduplicate_column_names(features: Iterable[str]) -> dict[str, str]:
    """Map features to column names, adding a numeric suffix on collision (Spark ignores case)."""
    used_names = {"split", *NON_FEATURE_COLUMNS}
    names = {}
    for feature in features:
        candidates = (feature if n == 1 else f"{feature}_{n}" for n in count(1))
        names[feature] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(names[feature].lower())
    return names


def _build_typed_table(users: DataFrame, roles: Lookup) -> DataFrame:
    is_numeric = dict(
        sorted((row.feature, row.numeric) for row in roles.fetch("column names"))
    )
    columns = (
        col("known")[feature]
        .cast("double" if is_numeric[feature] else "string")
        .alias(name)
        for feature, name in _deduplicate_column_names(is_numeric).items()
    )
    return users.select("split", *NON_FEATURE_COLUMNS, *columns)


def _write_vectors(users: DataFrame, entries: DataFrame, store: Store) -> None:
    role = expr("if(numeric, 'continuous', 'categorical') AS role")
    level_counts = entries.groupBy(
        "feature", "level", role, "minimum", "maximum"
    ).count()
    ranked = with_rank(level_counts, [desc("role"), "feature", "level"])
    layout = store.write(
        "layout",
        ranked.selectExpr(
            "int(rank - 1) AS position", "* EXCEPT (rank, count)", "count AS users"
        ),
    )
    positions = Lookup.over(layout, ["feature", "level"], demand="users")
    indexed = positions.join(entries, "inner", {"position": "position"})
    pairs = indexed.groupBy(*USER_KEY).agg(
        expr("collect_list(struct(position, value)) AS held")
    )
    vector = to_sparse_vector(sort_array(coalesce("held", array())), layout.count())
    all_users = users.join(pairs, list(USER_KEY), "left")
    store.write("vectors", all_users.select(*USER_KEY, vector.alias("features")))


def write_inferred_features(lines: DataFrame, store: Store) -> DataFrame:
    """Write the `quarantine`, typed `users`, `entries`, `layout` and `vectors` tables.

    Each entry is one non-missing feature of one user: a number min-max scaled to [0, 1], or a
    one-hot encoded level. No outlier capping, imputation or category merging is applied.
    """
    classified = validate_user_lines(lines, parse_file_headers(lines))
    users = get_latest_users(classified, NON_FEATURE_COLUMNS)
    feature_values = users.select(*USER_KEY, explode("known").alias("feature", "text"))
    roles = _infer_roles(feature_values)
    scaled_sql = (
        "nvl(try_divide(try_cast(text AS double) - minimum, maximum - minimum), 0)"
    )
    entries = roles.join(feature_values).selectExpr(
        "*",
        "if(numeric, NULL, text) AS level",
        f"if(numeric, {scaled_sql}, 1) AS value",
    )
    rejected = classified.where("outcome = 'quarantine'").select(*QUARANTINE_COLUMNS)
    run_concurrently(
        store.spark,
        lambda: store.write("quarantine", rejected),
        lambda: store.write("users", _build_typed_table(users, roles)),
        lambda: store.write(
            "entries", entries.select(*USER_KEY, "feature", "level", "value")
        ),
        lambda: _write_vectors(users, entries, store),
    )
    return store.read("entries")


def csv_to_inferred_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Encode exported users, treating each column as a feature of its inferred type.

    Read the files in `csv_folder` if given, otherwise the `user_lines` table in `data_dir`.
    """
    if csv_folder:
        lines = read_lines(spark, csv_folder)
    else:
        lines = read_table(spark, data_dir, "user_lines")
    store = Store(spark, output)
    entries = write_inferred_features(lines, store)
    store.commit()
    return entries
