"""Tests that approximate aggregates and random samples stay within tolerance of exact results."""

import math

import pandas as pd
import pytest

from landfall.plans import destinations, estimates
from landfall.sources.tables import table_path


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(data_dir):
    sessions_pdf = pd.read_parquet(table_path(data_dir, "sessions"))
    return sessions_pdf.dropna(subset="user_id").fillna({"action": "message"})


def assert_near_percentile(estimate, values, percentile):
    assert (values < estimate).sum() <= (percentile / 100 + 0.002) * len(values) + 1
    assert (values > estimate).sum() <= (1 - percentile / 100 + 0.002) * len(values) + 1


def test_action_medians(spark, data_dir, events):
    actual = {
        row.action: row
        for row in estimates.approx_action_medians(spark, data_dir).collect()
    }
    assert set(actual) == set(events.action)
    for action, seconds in events.groupby("action").secs_elapsed:
        assert actual[action].known == seconds.count()
        if seconds.count():
            assert_near_percentile(actual[action].median_secs, seconds.dropna(), 50)
        else:
            assert actual[action].median_secs is None


def test_activity_percentiles(spark, data_dir, events):
    seconds_by_user = events.groupby("user_id").secs_elapsed
    measures = {
        "secs_elapsed": events.secs_elapsed.dropna(),
        "action_count": seconds_by_user.size(),
        "duration": seconds_by_user.sum(),
    }
    actual = estimates.approx_activity_percentiles(spark, data_dir).collect()
    assert len(actual) == 9
    for row in actual:
        assert row.n == len(measures[row.measure])
        assert_near_percentile(row.value, measures[row.measure], row.percentile)


def test_column_cardinalities(spark, data_dir):
    actual = estimates.approx_column_cardinalities(spark, data_dir).collect()
    assert len(actual) == 20
    for row in actual:
        values = pd.read_parquet(table_path(data_dir, row.table_name))[row.column_name]
        assert row.known == values.count()
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.04)


def test_action_reach(spark, data_dir, events):
    actual = estimates.approx_action_reach(spark, data_dir).collect()
    users_by_action = events.groupby("action").user_id
    assert {
        row.action: row.events for row in actual
    } == users_by_action.size().to_dict()
    reach = {row.action: row.users for row in actual}
    assert reach == pytest.approx(dict(users_by_action.nunique()), rel=0.04)


def test_exact_size_split_preserves_label_proportions(spark, data_dir):
    split_pdf = destinations.exact_size_holdout_split(spark, data_dir).toPandas()
    assert sorted(split_pdf.id) == sorted(
        pd.read_parquet(table_path(data_dir, "train_users")).id
    )
    is_holdout = split_pdf.subset == "holdout"
    assert is_holdout.sum() == math.ceil(len(split_pdf) / 5)
    for _, group in is_holdout.groupby(split_pdf.country_destination):
        assert group.sum() == pytest.approx(
            len(group) / 5, abs=2 * math.sqrt(len(group))
        )


def test_resample_balances_classes(spark, data_dir):
    users_pdf = pd.read_parquet(table_path(data_dir, "train_users")).set_index("id")
    sampled_pdf = destinations.balanced_resample(spark, data_dir).toPandas()
    assert list(sampled_pdf.country_destination) == list(
        users_pdf.country_destination[sampled_pdf.id]
    )
    rows_per_class = len(users_pdf) / users_pdf.country_destination.nunique()
    expected = dict.fromkeys(users_pdf.country_destination, rows_per_class)
    class_counts = dict(sampled_pdf.country_destination.value_counts())
    assert class_counts == pytest.approx(expected, abs=5 * math.sqrt(rows_per_class))
