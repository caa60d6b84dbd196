"""Tests that imputation probes the broadcast lookup table only for rows with null values."""

import pytest

from landfall.operators.imputation import fill_nulls
from landfall.operators.lookup import Lookup
from landfall.sources.tables import create_local_dataframe
from tests.support import physical_plan

ROWS = [(1, "a", None), (2, "a", 5), (3, None, None), (4, None, 6), (5, "b", None)]


def filled(spark, lookup_rows):
    lookup = Lookup.build(
        create_local_dataframe(spark, lookup_rows, "key string, value int"), ["key"]
    )
    return fill_nulls(
        create_local_dataframe(spark, ROWS, "id int, key string, value int"),
        ["value"],
        [lookup],
    )


@pytest.mark.parametrize("other", ["c", None])
def test_fills_nulls_and_preserves_existing_values(spark, either_plan, other):
    actual = dict(filled(spark, [("a", 1), (other, 2)]).select("id", "value").collect())
    assert actual == {1: 1, 2: 5, 3: None if other else 2, 4: 6, 5: None}


def test_non_null_rows_skip_broadcast_lookup(spark):
    assert "BroadcastHashJoin [if (isnull(value" in physical_plan(
        filled(spark, [("a", 1)])
    )
