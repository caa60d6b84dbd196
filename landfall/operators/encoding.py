"""Encode continuous and categorical columns as feature vectors."""

import hashlib
import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructType

from landfall.concurrency import run_concurrently
from landfall.functions.literals import isin_sql, string_array_sql
from landfall.operators.frequencies import to_long_format, value_counts
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank
from landfall.operators.scaling import Bounds, column_bounds, scaled_sql
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe

# Vocabularies within both limits are inlined in the query plan; larger ones are joined.
INLINE_LEVELS = 64
INLINE_BYTES = 2**14
_POSITIONS_SCHEMA = "position int, feature string, level string, role string, minimum double, maximum double"


class LayoutMismatchError(ValueError):
    """Raised when feature vectors were encoded with a different layout than expected."""


class FeatureRoles(NamedTuple):
    """Feature column names, grouped by encoding type."""

    continuous: list[str]
    categorical: list[str]


def assign_roles(
    schema: StructType,
    ignore: Collection[str] = (),
    force_categorical: Collection[str] = (),
) -> FeatureRoles:
    """Classify every column not in `ignore` as continuous or categorical, or raise ValueError.

    String columns are categorical. Numeric ones are continuous unless in `force_categorical`.
    """
    features = [field for field in schema if field.name not in ignore]
    if unknown := set(force_categorical) - {field.name for field in features}:
        raise ValueError(f"not among the feature columns: {sorted(unknown)}")
    roles = FeatureRoles([], [])
    for field in features:
        if field.name in force_categorical or isinstance(field.dataType, StringType):
            roles.categorical.append(field.name)
        elif isinstance(field.dataType, NumericType):
            roles.continuous.append(field.name)
        else:
            raise ValueError(f"feature column {field.simpleString()} has no role")
    return roles


def _position_ranges(offset: int, level_counts: dict[str, int]) -> dict[str, range]:
    starts = accumulate(level_counts.values(), initial=offset)
    return {
        c: range(start, start + count)
        for (c, count), start in zip(level_counts.items(), starts)
    }


@dataclass(frozen=True)
class FeatureLayout:
    """The mapping from feature vector positions to source columns and levels.

    Scaled numeric features come first, sorted by column name, followed by one-hot indicators sorted
    by column and level. `positions` holds the full mapping as a distributed table, so there can be
    as many levels as rows. Only small vocabularies are also kept on the driver, in `inline`.
    """

    positions: DataFrame
    bounds: dict[str, Bounds]
    level_counts: dict[str, int]
    inline: dict[str, list[str]]
    digest: str

    @classmethod
    def fit(cls, df: DataFrame, roles: FeatureRoles) -> Self:
        """Compute the scaling bounds and categorical vocabularies from `df`."""
        spark = df.sparkSession
        bounds, levels = run_concurrently(
            spark,
            lambda: column_bounds(df, sorted(roles.continuous)),
            lambda: materialize(value_counts(df, roles.categorical)),
        )
        agg_exprs = (
            F.count("*"),
            F.sum(octet_length("value")),
            bit_xor(xxhash64("value")),
        )
        stats = sorted(levels.groupBy("column_name").agg(*agg_exprs).collect())
        level_counts = {column: count for column, count, _, _ in stats}
        inline_cols = [
            c
            for c, count, nbytes, _ in stats
            if count <= INLINE_LEVELS and nbytes <= INLINE_BYTES
        ]
        is_inline = expr(isin_sql("column_name", inline_cols))
        inline_rows = levels.where(is_inline).collect()
        inline = {
            c: sorted(row.value for row in inline_rows if row.column_name == c)
            for c in inline_cols
        }

        spans = _position_ranges(len(bounds), level_counts)
        local_rows = [
            (n, c, None, "continuous", *bounds[c]) for n, c in enumerate(bounds)
        ]
        for c, names in inline.items():
            local_rows += [
                (n, c, name, "categorical", None, None)
                for n, name in zip(spans[c], names)
            ]
        positions = create_local_dataframe(spark, local_rows, _POSITIONS_SCHEMA)
        if len(inline_cols) < len(stats):
            starts = map_from_arrays(
                lit(list(spans)), lit([s.start for s in spans.values()])
            )
            indexed_df = with_rank(
                levels.where(~is_inline), ["value"], ["column_name"]
            ).select(
                (starts[col("column_name")] + col("rank") - 1)
                .cast("int")
                .alias("position"),
                col("column_name").alias("feature"),
                col("value").alias("level"),
                lit("categorical").alias("role"),
            )
            positions = materialize(
                positions.unionByName(indexed_df, allowMissingColumns=True)
            )
        digest = hashlib.sha256(json.dumps([bounds, stats]).encode()).hexdigest()
        return cls(positions, bounds, level_counts, inline, digest)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a layout written by `save`."""
        metadata = store.facts["layout"]
        bounds = {column: Bounds(*pair) for column, pair in metadata["bounds"].items()}
        return cls(store.read("layout"), **(metadata | {"bounds": bounds}))

    def save(self, store: Store) -> None:
        """Write the `layout` table and its metadata to the store."""
        store.write("layout", self.positions)
        field_names = "bounds", "level_counts", "inline", "digest"
        store.facts["layout"] = {name: getattr(self, name) for name in field_names}

    @property
    def spans(self) -> dict[str, range]:
        """The range of vector positions for each column."""
        return _position_ranges(0, dict.fromkeys(self.bounds, 1) | self.level_counts)

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.bounds) + sum(self.level_counts.values())

    @cached_property
    def _long_vocabularies(self) -> dict[str, Lookup]:
        def build_lookup(column: str) -> Lookup:
            levels = self.positions.where(col("feature") == column)
            return Lookup.over(
                levels.selectExpr("level AS _level", "position"), ["_level"]
            )

        return {c: build_lookup(c) for c in self.level_counts if c not in self.inline}

    def encode(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus a `features` vector. Nulls and unseen levels encode as 0.

        Vectors are sparse, so each is stored as its scaled `numbers` and the positions of its
        active `indicators`. The column metadata holds the layout digest and is preserved on write.
        """
        numeric_exprs = [
            f"coalesce({scaled_sql(c, bounds)}, 0)" for c, bounds in self.bounds.items()
        ]
        indicator_exprs = []
        for column, span in _position_ranges(
            len(numeric_exprs), self.level_counts
        ).items():
            value_sql = f"string(`{column}`)"
            if column in self.inline:
                levels_sql = string_array_sql(self.inline[column])
                positions_sql = f"sequence({span[0]}, {span[-1]})"
                indicator_exprs.append(
                    f"map_from_arrays({levels_sql}, {positions_sql})[{value_sql}]"
                )
            else:
                indicator_exprs.append(f"_position_{span.start}")
                keyed_df = df.withColumn("_level", expr(value_sql))
                vocabulary = self._long_vocabularies[column]
                # Materialize first, because a large lookup scans its input more than once.
                keyed_df = keyed_df if vocabulary.is_small else materialize(keyed_df)
                df = vocabulary.join(
                    keyed_df, columns={"position": indicator_exprs[-1]}
                )
        vector = expr(
            f"struct(CAST(array({', '.join(numeric_exprs)}) AS array<double>) AS numbers,"
            f" array_compact(CAST(array({', '.join(indicator_exprs)}) AS array<int>)) AS indicators)"
        )
        return df.select(
            *keep_cols, vector.alias("features", metadata={"layout": self.digest})
        )

    def to_dense(self, features_df: DataFrame) -> DataFrame:
        """Convert `features` to a dense array by zero-filling between the active indicators."""
        self.require_match(features_df)
        runs_sql = (
            f"zip_with(array_prepend(features.indicators, {len(self.bounds) - 1}),"
            f" array_append(features.indicators, {self.width}),"
            " (last, next) -> concat(array_repeat(0D, next - last - 1), array(1D)))"
        )
        dense_sql = (
            f"slice(concat(features.numbers, flatten({runs_sql})), 1, {self.width})"
        )
        return features_df.withColumn("features", expr(dense_sql))

    def to_sparse(self, features_df: DataFrame) -> DataFrame:
        """Convert `features` to the `to_sparse_vector` format for use by other tools."""
        self.require_match(features_df)
        return features_df.withColumn(
            "features", to_sparse_vector(_nonzero_entries_expr(), self.width)
        )

    def require_match(self, features_df: DataFrame) -> None:
        """Raise `LayoutMismatchError` unless `features_df` was encoded with this layout."""
        if features_df.schema["features"].metadata.get("layout") != self.digest:
            raise LayoutMismatchError(
                "the features were not encoded with the layout that is expected"
            )


def validate_vectors(features_df: DataFrame) -> None:
    """Raise ValueError if any vector is null or contains a null, NaN or infinite value."""
    is_finite_sql = "forall(features.numbers, x -> abs(x) < double('inf'))"
    if not features_df.where(f"{is_finite_sql} IS NOT TRUE").isEmpty():
        raise ValueError("a model input is null, NaN or infinite")


def to_sparse_vector(entries: Column, width: int) -> Column:
    """Build a struct with MLlib's sparse vector fields from sorted `position`/`value` entries."""
    indices = entries["position"].alias("indices")
    values = entries["value"].alias("values")
    return struct(lit(width).alias("size"), indices, values)


def _nonzero_entries_expr() -> Column:
    numeric_sql = (
        "transform(features.numbers, (x, i) -> struct(i AS position, x AS value))"
    )
    indicator_sql = (
        "transform(features.indicators, i -> struct(i AS position, 1D AS value))"
    )
    return expr(
        f"concat(filter({numeric_sql}, entry -> entry.value != 0), {indicator_sql})"
    )


def explode_nonzero_entries(features_df: DataFrame) -> DataFrame:
    """Explode `features` into one row of `position` and `value` per nonzero entry."""
    return features_df.select("*", F.inline(_nonzero_entries_expr())).drop("features")


def sparse_one_hot(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """One-hot encode `columns` in long format, with one row per active indicator.

    `position` is the level's index and `width` is the total number of levels. The vocabulary stays
    distributed, so it can be as large as the data.
    """
    ranked_df = with_rank(value_counts(df, columns), ["column_name", "value"])
    indexed_df = ranked_df.withColumn("position", expr("int(rank - 1)")).drop("rank")
    vocabulary = Lookup.build(indexed_df, ["column_name", "value"], demand="count")
    long_df = to_long_format(df, columns, keep_cols).where("value IS NOT NULL")
    encoded_df = vocabulary.join(long_df, "inner", {"position": "position"})
    width = lit(vocabulary.table.count())
    return encoded_df.withColumnRenamed("value", "level").withColumn("width", width)
