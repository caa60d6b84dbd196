import os
import random
from collections import Counter
from itertools import accumulate
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from landfall import limits
from landfall.operators.encoding import FeatureLayout, assign_roles, validate_vectors
from landfall.operators.evaluation import (
    compute_overall_metrics,
    compute_classification_report,
    rankings,
)
from landfall.operators.frequencies import get_top_values
from landfall.operators.labels import LabelSet
from landfall.operators.lookup import Lookup
from landfall.operators.percentiles import exact_percentiles, group_medians
from landfall.operators.profiling import compute_correlations, compute_histograms
from landfall.operators.ranking import with_running_totals
from landfall.operators.rare_values import collapse_rare_values, find_frequent_values
from landfall.operators.records import read_lines
from landfall.operators.sampling import balance_classes, exact_split
from landfall.operators.sketches import approximate_distinct_sql, find_heavy_hitters
from landfall.operators.skew import HotKeys
from landfall.presets import RareCategoryRule
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.support import physical_plan, collect_sorted_tuples


def test_percentiles_match_numpy_across_distributions(spark, either_plan):
    rng = random.Random(1)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-200, 200) for _ in range(300)],
        "narrow": [1e9 + rng.random() for _ in range(300)],
        "ties": [0.0] * 200 + [-0.0, 1.0, 2.0],
        "single": [4.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark, [*rows, ("ties", None), ("unknown", nan)], "key string, x double"
    )
    percentiles = [0, 25, 50, 51, 100]
    actual = exact_percentiles(df, ["key"], "x", percentiles).collect()
    assert {(key, p): value for key, p, value in actual} == pytest.approx(
        {
            (key, p): np.percentile(values, p)
            for key, values in groups.items()
            for p in percentiles
        },
        rel=1e-13,
        abs=0,
    )


def test_median_handles_weights_and_infinities(spark):
    rows = [("a", 1.0, 3), ("a", 5.0, 2), ("a", inf, 1), ("b", -inf, 2), ("b", 0.0, 1)]
    df = create_local_dataframe(spark, rows, "key string, x double, n long")
    assert collect_sorted_tuples(group_medians(df, ["key"], "x", weight="n")) == [
        ("a", 3.0),
        ("b", -inf),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_null_safe_join(spark, either_plan, how):
    keys = ["hot"] * 30 + ["hot but absent"] * 20 + [None] * 10 + ["cold", "absent"]
    df = create_local_dataframe(spark, list(enumerate(keys)), "n int, key string")
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("cold", 2), (None, 3)], "key string, value int"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"), expr("key <=> other"), how
    ).drop("other")
    assert collect_sorted_tuples(
        Lookup.build(lookup_df, ["key"]).join(df, how)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("adaptive", [True, False])
def test_empty_lookup_matches_nothing(spark, configure, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    empty_df = create_local_dataframe(spark, [], "id long").groupBy("id").count()
    assert collect_sorted_tuples(
        Lookup.build(empty_df, ["id"]).join(spark.range(1))
    ) == [(0, None)]


def test_lookup_broadcast_threshold_uses_in_memory_size(spark, configure):
    configure(limits.BROADCAST_BYTES_SETTING, 100_000)
    df = spark.range(100)
    small_df, large_df = (
        df.selectExpr("id", f"repeat('x', {n}) AS text") for n in (1, 5000)
    )
    assert "Broadcast" in physical_plan(Lookup.build(small_df, ["id"]).join(df))
    assert "Broadcast" not in physical_plan(Lookup.build(large_df, ["id"]).join(df))


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    df = spark.range(0, 9000, 1, 10).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert len(HotKeys.find(df, ["key"]).hashes) == 1
    joined_df = Lookup.build(df.distinct().withColumn("value", lit(1)), ["key"]).join(
        df
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert (
        sum(partition_sizes.values()) == 9000 and max(partition_sizes.values()) < 2000
    )


@pytest.mark.parametrize("length, is_broadcast", [(1, True), (5000, False)])
def test_broadcast_threshold_applies_to_hot_key_values(
    spark, as_if_huge, configure, length, is_broadcast
):
    configure(limits.BROADCAST_BYTES_SETTING, 1000)
    df = spark.range(300).selectExpr("if(id % 3 = 0, -1, id) AS key")
    lookup_df = df.distinct().selectExpr("key", f"repeat('x', {length}) AS text")
    joined_df = Lookup.build(lookup_df, ["key"]).join(df)
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
    assert joined_df.where("text IS NOT NULL").count() == 300
    values_df = df.selectExpr("0 AS key", f"repeat(key, {length}) AS text")
    assert (
        "Broadcast" in physical_plan(get_top_values(values_df, ["key"], ["text"]))
    ) == is_broadcast


def test_running_totals_carry_across_partitions(spark, as_if_huge):
    rows = [
        (group, n)
        for group, size in [("a", 500), ("b", 1), ("c", 40)]
        for n in range(size)
    ]
    df = create_local_dataframe(spark, rows, "group string, n int")
    totals = {"rank": lit(1), "sum": col("n")}
    expected = [
        (group, n, size - n, total)
        for group, size in Counter(group for group, _ in rows).items()
        for n, total in zip(reversed(range(size)), accumulate(reversed(range(size))))
    ]
    assert collect_sorted_tuples(
        with_running_totals(df, [desc("n")], totals, ["group"])
    ) == sorted(expected)


def test_value_at_frequency_threshold_is_not_collapsed(spark):
    values = ["common"] * 80 + ["at"] * 7 + ["under"] * 6 + [None] * 7
    df = create_local_dataframe(spark, [(value,) for value in values], "x string")
    rules = {"x": RareCategoryRule(0.07, "Other")}
    collapsed_df = collapse_rare_values(
        df, rules, find_frequent_values(df, rules, total=100)
    )
    counts = Counter(x for (x,) in collapsed_df.collect())
    assert counts == {"common": 80, "at": 7, "Other": 6, None: 7}


def test_histograms_include_upper_edge_and_widen_constant_range(spark):
    rows = [(x, 7, None) for x in (0, 4, 5, 10)]
    df = create_local_dataframe(spark, rows, "x int, constant int, unknown int")
    assert collect_sorted_tuples(
        compute_histograms(df, {"x": 2, "constant": 2, "unknown": 2})
    ) == [
        ("constant", 1, 6.5, 7.0, 0),
        ("constant", 2, 7.0, 7.5, 4),
        ("x", 1, 0.0, 5.0, 2),
        ("x", 2, 5.0, 10.0, 2),
    ]


def test_correlations_handle_degenerate_inputs(spark):
    rows = [(1.0, 0.1, 3.0, 1.0), (2.0, 0.1, 1.0, 2.0), (3.0, 0.1, -1.0, None)]
    df = create_local_dataframe(
        spark, rows, "y double, constant double, line double, two double"
    )
    assert collect_sorted_tuples(
        compute_correlations(df, "y", ["constant", "line", "two"])
    ) == [
        ("constant", 3, None, None),
        ("line", 3, pytest.approx(-1), pytest.approx(0, abs=1e-7)),
        ("two", 2, pytest.approx(1), None),
    ]


def test_layout_encodes_nulls_constants_and_unseen_values(spark):
    schema = "id int, size double, same int, colour string, month int"
    train_rows = [
        (1, 1.0, 7, "red", 2),
        (2, 5.0, 7, "Red", 10),
        (3, None, None, None, None),
    ]
    train_df = create_local_dataframe(spark, train_rows, schema)
    layout = FeatureLayout.fit(
        train_df, assign_roles(train_df.schema, ["id"], ["month"])
    )
    assert [row[2] for row in collect_sorted_tuples(layout.positions)] == [
        None,
        None,
        "Red",
        "red",
        "10",
        "2",
    ]

    df = create_local_dataframe(spark, [*train_rows, (4, 9.0, 8, "blue", 2)], schema)
    assert collect_sorted_tuples(layout.to_dense(layout.encode(df, ["id"]))) == [
        (1, [0, 0, 0, 1, 0, 1]),
        (2, [0, 1, 1, 0, 1, 0]),
        (3, [0, 0, 0, 0, 0, 0]),
        (4, [0, 2, 0, 0, 0, 1]),
    ]
    with pytest.raises(ValueError, match="NaN"):
        validate_vectors(layout.encode(df.withColumn("size", lit(nan)), []))


def test_rejects_column_without_role(spark):
    with pytest.raises(ValueError, match="day:date has no role"):
        assign_roles(create_local_dataframe(spark, [], "n int, day date").schema)


def test_large_vocabularies_are_encoded_via_join(spark, either_plan):
    df = spark.range(100).selectExpr(
        "id",
        "lpad(id, 2, '0') AS many",
        "string(id % 2) AS few",
        "repeat(id % 3, 9000) AS long",
    )
    store = Store(spark)
    FeatureLayout.fit(df, assign_roles(df.schema, ["id"])).save(store)
    layout = FeatureLayout.load(store)
    assert (layout.inline, layout.width) == ({"few": ["0", "1"]}, 105)
    unseen_df = create_local_dataframe(
        spark, [(100, "new", "0", None)], df.schema.toDDL()
    )
    actual = collect_sorted_tuples(
        layout.encode(df.union(unseen_df), ["id"]).select("id", "features.indicators")
    )
    assert actual == [*((n, [n % 2, 2 + n % 3, 5 + n]) for n in range(100)), (100, [0])]


@pytest.mark.parametrize("size, held_out", [(1, 1), (15, 3), (301, 61)])
def test_exact_split_has_expected_size_and_is_order_independent(
    spark, as_if_huge, size, held_out
):
    df = spark.range(size).selectExpr("string(id) AS id")
    split = collect_sorted_tuples(exact_split(df, "id", 0.2, seed=2))
    assert (
        len(split) == size
        and sum(subset == "holdout" for _, subset in split) == held_out
    )
    assert split == collect_sorted_tuples(
        exact_split(df.orderBy(desc("id")), "id", 0.2, seed=2)
    )


def test_balancing_equalizes_class_sizes_and_assigns_copy_numbers(spark, either_plan):
    labels = ["big"] * 2900 + ["small"] * 99 + ["lone"]
    df = create_local_dataframe(
        spark, [(str(n), x) for n, x in enumerate(labels)], "id string, x string"
    )
    sampled_rows = collect_sorted_tuples(balance_classes(df, "id", "x", seed=2))
    class_sizes = Counter(label for _, label, _ in sampled_rows)
    assert class_sizes == pytest.approx(
        dict.fromkeys(set(labels), 1000), abs=5 * 1000**0.5
    )
    copy_counts = Counter(key for key, _, _ in sampled_rows)
    expected_copies = {
        (key, n + 1) for key, count in copy_counts.items() for n in range(count)
    }
    assert {(key, copy_no) for key, _, copy_no in sampled_rows} == expected_copies
    assert sampled_rows == collect_sorted_tuples(
        balance_classes(df.repartition(3), "id", "x", seed=2)
    )


@pytest.mark.parametrize("distinct", [700, 1600, 60_000])
def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark, distinct):
    def estimate_distinct(num_rows: int, num_partitions: int, step: int) -> int:
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            f"id * {step} % {distinct} AS x"
        )
        return df.selectExpr(approximate_distinct_sql("x")).first()[0]

    baseline = estimate_distinct(distinct, 1, 1)
    assert baseline == pytest.approx(distinct, rel=0.03)
    assert (
        baseline
        == estimate_distinct(distinct, 1, 11)
        == estimate_distinct(3 * distinct, 7, 13)
    )


def test_heavy_hitters_include_value_at_threshold_in_long_tail(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'at' WHEN id % 201 = 0 THEN 'under' ELSE string(id) END"
    df = spark.range(0, 100_000, 1, 5).selectExpr(f"{value_expr} AS x")
    assert collect_sorted_tuples(find_heavy_hitters(df, ["x"], 0.005)) == [
        ("x", "at", 500)
    ]


def test_lines_are_numbered_in_order_across_file_splits(
    spark, configure, tmp_path, either_plan
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "old.csv": ["head", "", *(f"{n},x" for n in range(400))],
        "new.csv": ["head", "1,x"],
    }
    for mtime, (name, lines) in enumerate(files.items()):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (mtime, mtime))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    actual = collect_sorted_tuples(read_lines(spark, str(tmp_path), first_line_id=100))
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 100)]


def test_metrics_match_worked_example(spark):
    labels = LabelSet.from_counts({"a": 1, "b": 1, "c": 2})
    rows = [
        ("clear", 0, 1.0, [0.5, 0.3, 0.2]),
        ("tied first", 1, 2.0, [0.4, 0.4, 0.2]),
        ("tied last", 2, 1.0, [0.5, 0.25, 0.25]),
        ("zero", 2, 1.0, [0.4, 0.6, 0.0]),
    ]
    schema = "id string, label_index int, weight double, probabilities array<double>"
    scored_df = create_local_dataframe(spark, rows, schema)

    metrics = compute_overall_metrics(scored_df, [], k=2).first()
    assert tuple(metrics) == pytest.approx(
        (4, 0.25, 0.75, 0.407732, 5, 26.937874), abs=1e-6
    )
    assert (
        "".join(
            row[2]
            for row in collect_sorted_tuples(rankings(scored_df, labels, ["id"], k=2))
        )
        == "abababba"
    )
    assert collect_sorted_tuples(compute_classification_report(scored_df, labels))[
        :2
    ] == [
        ("average", "all", pytest.approx(1 / 12), 0.25, 0.125, 4),
        ("label", "a", pytest.approx(1 / 3), 1.0, 0.5, 1),
    ]
