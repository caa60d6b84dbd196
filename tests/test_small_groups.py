"""Batched counting of small groups must match the Spark aggregations used for hot keys."""

import random

import pyarrow as pa
import pytest

from landfall.operators import frequencies
from landfall.operators.groups import GroupedBatch, rebatch_by_key
from landfall.operators.imputation import compute_mode_fills
from landfall.operators.skew import HotKeys
from landfall.plans.frequencies import user_action_top_values
from landfall.plans.summary import user_commonest_values, user_distinct_counts
from landfall.sources.tables import create_local_dataframe
from tests.support import assert_same_table, physical_plan

NO_HEAVY_KEYS = HotKeys(("user",), ())


@pytest.fixture
def rows(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(5)
    texts = [None, None, "", "a", "A", "é", "\uffff", "\U0001f600"]
    choices = (
        [None, *map(str, range(90))],
        ["x", None],
        texts,
        texts,
        [1, 2],
        [None, -1.5, 4.0],
    )
    records = [tuple(map(rng.choice, choices)) for _ in range(400)]
    records += [("busy", *row[1:]) for row in records[:40]] + [
        ("blank", *[None] * 3, 1, None)
    ]
    schema = "user string, action string, kind string, detail string, count long, time double"
    return create_local_dataframe(spark, records, schema)


def build_heavy_user_keys(df, condition: str = "true") -> HotKeys:
    hashes = df.where(condition).selectExpr("xxhash64(user)").distinct().collect()
    return HotKeys(("user",), tuple(value for (value,) in hashes))


def test_rebatch_by_key_emits_completed_groups_immediately():
    batch_keys = [[1, 2], [2, 2], [], [2, 3], [4, 4], [5, 5]]
    batches = (
        pa.record_batch({"run": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    actual = [batch["run"].to_pylist() for batch in rebatch_by_key(batches, "run")]
    assert actual == [[1], [2, 2, 2, 2], [3], [4, 4], [5, 5]]


def test_interleaved_keys_are_grouped_separately():
    groups = GroupedBatch(
        pa.record_batch({"key": ["a", None, "a"], "x": [1, 2, 4]}), ["key"]
    )
    assert groups.keys["key"].to_pylist() == ["a", None]
    assert groups.merge("x", "sum").to_pylist() == [5, 2]


def test_small_group_profiles_avoid_per_value_aggregation(rows):
    input_df = rows.selectExpr(
        "*", "time AS longest", "time AS shortest", "int(count) AS most"
    )
    aggs = {"time": "sum", "longest": "max", "shortest": "min", "most": "max"}
    batched_df, mixed_df, aggregated_df = (
        frequencies.compute_group_profiles(
            input_df, "user", {"kind": "kinds", "detail": "n"}, aggs, hot_keys
        )
        for hot_keys in (
            NO_HEAVY_KEYS,
            build_heavy_user_keys(rows, "user = 'busy'"),
            build_heavy_user_keys(rows),
        )
    )
    assert "Aggregate" not in physical_plan(batched_df)
    assert_same_table(batched_df, aggregated_df)
    assert_same_table(mixed_df, aggregated_df)


def test_small_group_mode_fills_use_one_shuffle(rows):
    args = rows, ["user", "action"], ["kind", "detail"], "count"
    batched_df = compute_mode_fills(*args, NO_HEAVY_KEYS)
    assert physical_plan(batched_df).count("Exchange ") == 1
    assert_same_table(batched_df, compute_mode_fills(*args))
    assert_same_table(
        compute_mode_fills(*args, build_heavy_user_keys(rows, "user IS NULL")),
        batched_df,
    )


@pytest.mark.parametrize("job", [user_commonest_values, user_distinct_counts])
def test_per_user_jobs_have_no_aggregate_in_physical_plan(spark, awkward, job):
    assert "Aggregate" not in physical_plan(job(spark, awkward))


def test_small_group_top_values_are_counted_in_batches(spark, awkward, rows):
    plan = physical_plan(user_action_top_values(spark, awkward))
    assert "Aggregate" not in plan and "Window" not in plan
    batched_df, mixed_df, aggregated_df = (
        frequencies.get_top_values(
            rows, ["user", "action"], ["kind", "detail"], hot_keys
        )
        for hot_keys in (
            NO_HEAVY_KEYS,
            build_heavy_user_keys(rows, "user = 'busy'"),
            build_heavy_user_keys(rows),
        )
    )
    assert_same_table(batched_df, aggregated_df)
    assert_same_table(mixed_df, aggregated_df)


@pytest.mark.parametrize("form", ["plain", "null entries", "null indices"])
def test_nulls_are_imputed_with_group_mode_or_fallback(form):
    def make_array(*values):
        if form == "null entries":
            return pa.DictionaryArray.from_arrays(
                [*range(len(values))], [*values, "unused"]
            )
        return (
            pa.array(values)
            if form == "plain"
            else pa.array(values).dictionary_encode()
        )

    columns = {
        "key": make_array("a", "b", "b", "b", "c", None, None, None),
        "value": make_array(None, "y", None, "x", "z", "x", "y", None),
        "fallback": make_array(*"fghijklm"),
        "count": [1, 2, 9, 2, 1, 1, 2, 1],
    }
    groups = GroupedBatch(pa.record_batch(columns), ["key"])
    assert groups.filled("value", "fallback", "count").to_pylist() == [*"fyxxzxyy"]
    assert groups.keys["key"].take(groups.ids).to_pylist() == columns["key"].to_pylist()
    assert groups.count("value").distinct()[groups.ids].tolist() == [
        1,
        3,
        3,
        3,
        1,
        3,
        3,
        3,
    ]
