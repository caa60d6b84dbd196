"""Tests that packed and flat rows give the same results, whichever values are dictionary-encoded."""

import random

import pyarrow as pa
import pytest

from landfall import limits
from landfall.operators.frequencies import compute_group_profiles
from landfall.operators.imputation import compute_mode_fills
from landfall.operators.packed import PackedRows
from landfall.operators.skew import HotKeys
from landfall.sources.tables import create_local_dataframe
from tests.support import assert_same_table, physical_plan

AGGREGATIONS = {"time": "sum", "longest": "max", "shortest": "min"}
PROFILE_ARGS = "user", {"kind": "kinds", "detail": "details"}, AGGREGATIONS
FILL_ARGS = ["user", "action"], ["kind", "detail"], "count"


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    strings = [None, None, "", "a", "A", "\uffff", "\U0001f600", "z" * 300]
    choices = (
        [None, *map(str, range(90))],
        ["x", None],
        strings,
        strings,
        [1, 2**33],
        [None, -1.5, 4.0],
    )
    records = [tuple(map(rng.choice, choices)) for _ in range(400)]
    records += [("busy", *row[1:]) for row in records[:40]] + [
        ("blank", *[None] * 3, 1, None)
    ]
    schema = "user string, action string, kind string, detail string, count long, time double"
    return create_local_dataframe(spark, records, schema).selectExpr(
        "*", "time AS longest", "time AS shortest"
    )


def pack(df) -> PackedRows:
    counts_df = df.groupBy("action", "kind", "detail").count()
    return PackedRows.of(df, counts_df, AGGREGATIONS, HotKeys.find(df, ["user"]))


@pytest.mark.parametrize(
    "room", [0, 5000, 2**26], ids=["no codes", "a few", "all short kinds"]
)
def test_packed_aggregates_match_flat_aggregates(rows, configure, monkeypatch, room):
    monkeypatch.setattr("landfall.operators.packed._BATCH_ROWS", 9)
    configure(limits.BROADCAST_BYTES_SETTING, room)
    configure(limits.KEY_ROWS_SETTING, 30)
    packed = pack(rows)
    assert {row.user for row in packed.heavy.collect()} == {"busy"}
    assert_same_table(
        compute_group_profiles(packed, *PROFILE_ARGS),
        compute_group_profiles(rows, *PROFILE_ARGS),
    )
    assert_same_table(
        compute_mode_fills(packed, *FILL_ARGS), compute_mode_fills(rows, *FILL_ARGS)
    )


def test_non_hot_keys_pack_into_one_row_and_aggregate_without_shuffle(rows):
    packed = pack(rows)
    assert packed.light.count() == rows.select("user").distinct().count()
    for aggregated_df in (
        compute_group_profiles(packed, *PROFILE_ARGS),
        compute_mode_fills(packed, *FILL_ARGS),
    ):
        assert "Exchange" not in physical_plan(aggregated_df)


def test_transform_applies_to_encoded_unencoded_and_hot_key_rows(rows, configure):
    def fill_null_kind(df):
        return df.fillna("none", ["kind"])

    configure(limits.KEY_ROWS_SETTING, 30)
    transformed = pack(rows).changed(
        fill_null_kind, lambda batch: batch, fill_null_kind
    )
    assert_same_table(
        compute_group_profiles(transformed, *PROFILE_ARGS),
        compute_group_profiles(fill_null_kind(rows), *PROFILE_ARGS),
    )
    with pytest.raises(ValueError, match="changed already"):
        transformed.changed(fill_null_kind, lambda batch: batch, fill_null_kind)


def test_unpacked_batches_store_each_string_once(spark):
    string_exprs = (
        "repeat('x', 200) AS action",
        "string(id % 7) AS kind",
        "'d' AS detail",
    )
    time_exprs = (f"1D AS {name}" for name in AGGREGATIONS)
    df = spark.range(0, 700, 1, 1).selectExpr(
        "id % 100 AS user", *string_exprs, "1L AS count", *time_exprs
    )

    def check_column_size(batch):
        assert batch["action"].nbytes <= 250 + 8 * len(batch)
        return batch

    unchanged = pack(df).changed(
        lambda kinds_df: kinds_df, check_column_size, lambda hot_df: hot_df
    )
    assert_same_table(
        compute_group_profiles(unchanged, *PROFILE_ARGS),
        compute_group_profiles(df, *PROFILE_ARGS),
    )


def test_batch_aggregation_drops_groups_with_nothing_to_impute(rows, monkeypatch):
    batch_fns = []
    monkeypatch.setattr(
        PackedRows,
        "aggregate",
        lambda _, df_fn, batch_fn: batch_fns.append(batch_fn) or df_fn(rows),
    )
    compute_mode_fills(pack(rows), ["user"], ["kind"])
    batch = pa.record_batch(
        {"user": [*"aabbcd"], "kind": ["x", None, "x", "y", None, "x"]}
    )
    assert batch_fns[0](batch)["user"].to_pylist() == ["a"]
