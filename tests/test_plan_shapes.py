"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from landfall import limits
from landfall.operators.encoding import FeatureLayout
from landfall.operators.lookup import Lookup
from landfall.operators.percentiles import exact_percentiles
from landfall.operators.skew import HotKeys
from landfall.plans import cleaning, frequencies, summary
from landfall.plans.features import fit_transform_features
from landfall.plans.matrix import get_feature_roles
from landfall.sources.scratch import materialize
from landfall.sources.tables import read_table, read_users
from tests.support import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(scope="module")
def per_user(spark, awkward):
    events_df = cleaning.get_valid_events(read_table(spark, awkward, "sessions"))
    tallies_df = materialize(summary.tally(events_df))
    return summary.summarize_tallies(tallies_df, HotKeys.find(tallies_df, ["user_id"]))


def test_imputation_broadcasts_small_fill_tables_without_shuffle(spark, awkward):
    plan = physical_plan(cleaning.clean_events(read_table(spark, awkward, "sessions")))
    assert count_shuffles(plan) == 0 and plan.count("BroadcastHashJoin") == 2


def test_all_modes_and_distinct_counts_share_one_shuffle(per_user):
    assert count_shuffles(physical_plan(per_user)) == 1


def test_feature_encoding_is_a_jvm_only_projection(spark, awkward, per_user):
    features_df, _ = fit_transform_features(
        summary.enrich_with_summary(read_users(spark, awkward), per_user)
    )
    layout = FeatureLayout.fit(features_df, get_feature_roles(features_df))
    plan = physical_plan(layout.encode(features_df, ["id"]))
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert (
        "map_from_arrays" not in plan
    ), "the vocabularies should be folded into constants"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward):
    plan = physical_plan(summary.user_activity_totals(spark, awkward))
    assert "ReadSchema: struct<user_id:string,secs_elapsed:double>" in plan
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_most_active_users_avoids_full_sort(spark, awkward):
    assert "TakeOrderedAndProject" in physical_plan(
        frequencies.most_active_users(spark, awkward)
    )


def test_backtest_applies_window_group_limit_before_shuffle(spark, awkward):
    plan = physical_plan(cleaning.imputation_backtest(spark, awkward))
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_per_action_imputation_counts_do_not_rescan_per_user_counts(spark, awkward):
    events_df = cleaning.get_valid_events(read_table(spark, awkward, "sessions"))
    stats = cleaning.ImputationStatistics.learn(events_df, cleaning.tally(events_df))
    assert not set(stats.counted.inputFiles()) & set(stats.by_action.inputFiles())
    assert stats.by_action.groupBy().sum("events").first()[0] == events_df.count()


def test_percentiles_sharing_a_bin_do_not_duplicate_joined_rows(
    spark, configure, monkeypatch
):
    configure(limits.KEY_ROWS_SETTING, 50)
    df = spark.range(101).selectExpr("id % 1 AS key", "1000 + id / 128 AS x")
    join_results, original_join = [], Lookup.join

    def record_join(lookup, *args):
        join_results.append(original_join(lookup, *args))
        return join_results[-1]

    monkeypatch.setattr(Lookup, "join", record_join)
    percentiles_df = exact_percentiles(df, ["key"], "x", [25, 50, 75])
    assert sorted(percentiles_df.collect()) == [
        (0, p, 1000 + p / 128) for p in (25, 50, 75)
    ]
    assert join_results[0].count() == 101
