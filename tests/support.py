"""Test helpers for comparing tables and injecting job failures."""

import contextlib
import io
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from landfall.model.network import Network
from landfall.sources.schemas import TABLES
from landfall.sources.store import Store
from landfall.sources.tables import table_path


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def compute_local_gradient(network: Network, *batch: object) -> np.ndarray:
    """Compute the gradient locally for a batch of inputs, labels and weights."""
    gradient = np.zeros_like(network.parameters)
    network.add_gradient(*batch, gradient)
    return gradient


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextlib.contextmanager
def stop_at_commit(
    when: Callable[[Store], bool], after: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before, or after, the first commit matching `when`."""
    original_commit = Store.commit

    def failing_commit(store: Store) -> None:
        should_fail = when(store)
        if after or not should_fail:
            original_commit(store)
        if should_fail:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield


@contextlib.contextmanager
def folders_read() -> Iterator[dict[str, set[str]]]:
    """Record the directories read through `Store.read` within the context, keyed by table."""
    paths_by_table = defaultdict(set)
    original_read = Store.read

    def recording_read(
        store: Store, name: str, paths: list[str] | None = None
    ) -> DataFrame:
        paths_by_table[name].update(store.paths(name) if paths is None else paths)
        return original_read(store, name, paths)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "read", recording_read)
        yield paths_by_table


def count_parquet_rows(paths: Iterable[str]) -> int:
    """Return the total row count across the given Parquet directories."""
    return sum(len(pq.read_table(path)) for path in paths)


def _ordered(table: pa.Table) -> pa.Table:
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a small tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _ordered(actual), _ordered(expected)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_nested(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name} is {left.type} instead of {right.type}"
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), f"values differ in {name}"
