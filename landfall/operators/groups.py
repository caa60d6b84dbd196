"""Aggregation of small groups within a task, using Arrow batches of complete groups.

Spark would keep a hash table entry for every group and value in the partition, then sort them all
to find the modes. Batching keeps memory usage low regardless of partition size.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark, NaN is larger than any number.
_REDUCERS = {"sum": np.add, "min": np.fmin, "max": np.maximum}
# Up to this ratio of value range to row count, a presence mask is faster than sorting the rows.
_DENSE_RANGE_FACTOR = 8


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key `column` so that no key is split across batches."""
    pending = []
    for batch in filter(len, batches):
        values = batch[column].to_numpy()
        if last_run_start := int(np.searchsorted(values, values[-1])):
            pending.append(batch[:last_run_start])
        if pending and pending[-1][column][-1] != batch[column][-1]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _run_starts(sorted_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_ids, prepend=-1))


def _is_not_null(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


def _coded(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array into its distinct values, including null, and a code per row.

    For a dictionary array, only the entries are compared. They may be duplicated or unused.
    """
    if not pa.types.is_dictionary(values.type):
        encoded = values.dictionary_encode("encode")
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
    if values.indices.null_count:
        return _coded(values.dictionary_decode())
    uniques, codes = _coded(values.dictionary)
    return uniques, codes.take(values.indices.to_numpy())


def _factorize(values: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of integers in `[0, upper_bound)`."""
    if upper_bound > _DENSE_RANGE_FACTOR * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(upper_bound, bool)
    codes = np.empty(upper_bound, np.int64)
    is_present[values] = True
    uniques = np.flatnonzero(is_present)
    codes[uniques] = np.arange(len(uniques))
    return uniques, codes.take(values)


class Counts(NamedTuple):
    """Per-group value counts, ordered by `group` and `place`.

    `place` is an index into the sorted `values`, and `size` is that value's count in the group.
    """

    values: pa.Array
    group: np.ndarray
    place: np.ndarray
    size: np.ndarray

    def known(self) -> np.ndarray:
        """Return a mask selecting the counts of non-null values."""
        return _is_not_null(self.values)[self.place]

    def leaders(self) -> "Counts":
        """Return each group's highest counts, ignoring null unless it is the only value."""
        counts = np.where(self.known(), self.size, -1)
        is_mode = (
            counts == np.maximum.reduceat(counts, _run_starts(self.group))[self.group]
        )
        return Counts(
            self.values, self.group[is_mode], self.place[is_mode], self.size[is_mode]
        )

    def lowest(self) -> pa.Array:
        """Return the minimum value of each group."""
        return self.values.take(self.place[_run_starts(self.group)])

    def distinct(self) -> np.ndarray:
        """Return the distinct count of each group, including null."""
        return np.bincount(self.group)

    def nulls(self) -> np.ndarray:
        """Return the null count of each group."""
        return np.add.reduceat(
            np.where(self.known(), 0, self.size), _run_starts(self.group)
        )


class GroupedBatch:
    """A record batch grouped by `keys`. Null is treated as a regular key value.

    Key and counted columns may be dictionary arrays, which avoids reading their strings row by row.
    """

    def __init__(self, rows: pa.RecordBatch, keys: Sequence[str]):
        self.rows = rows
        self.ids = np.zeros(len(rows), np.int64)
        num_groups = 1
        encoded = {key: _coded(rows[key]) for key in keys}
        for values, codes in encoded.values():
            uniques, self.ids = _factorize(
                self.ids * len(values) + codes, num_groups * len(values)
            )
            num_groups = len(uniques)
        self.members = np.empty(num_groups, np.int64)
        self.members[self.ids] = np.arange(len(rows))
        self.keys = {
            k: values.take(codes[self.members])
            for k, (values, codes) in encoded.items()
        }

    def _count(
        self,
        values: pa.Array,
        codes: np.ndarray,
        weight: str | None,
        rows: np.ndarray | slice,
    ) -> Counts:
        order = pc.sort_indices(values).to_numpy()
        pair_ids = self.ids[rows] * len(order) + np.argsort(order).take(codes[rows])
        pair_ids, inverse = _factorize(pair_ids, len(self.members) * len(order))
        counts = np.zeros(len(pair_ids), np.int64)
        np.add.at(counts, inverse, self.rows[weight].to_numpy()[rows] if weight else 1)
        group_ids = pair_ids // len(order)
        return Counts(
            values.take(order), group_ids, pair_ids - group_ids * len(order), counts
        )

    def count(self, column: str, weight: str | None = None) -> Counts:
        """Count a column's values per group. `weight` names a frequency weight column."""
        return self._count(*_coded(self.rows[column]), weight, slice(None))

    def _mixed(self, not_null: np.ndarray) -> np.ndarray:
        is_present = np.zeros(2 * len(self.members), bool)
        is_present[2 * self.ids + not_null] = True
        return (is_present[::2] & is_present[1::2]).take(self.ids)

    def fillable(self, column: str) -> np.ndarray:
        """Return a mask of rows whose group has both null and non-null values in `column`."""
        values, codes = _coded(self.rows[column])
        return self._mixed(_is_not_null(values).take(codes))

    def filled(
        self, column: str, fallback: str, weight: str | None = None
    ) -> pa.DictionaryArray:
        """Fill nulls in `column` with the group mode, or the row's `fallback` if there is none."""
        (values, codes), (fallback_values, fallback_codes) = (
            _coded(self.rows[c]) for c in (column, fallback)
        )
        not_null = _is_not_null(values).take(codes)
        filled_codes = np.where(not_null, codes, len(values) + fallback_codes)
        dictionaries = [values, fallback_values]
        if len(fillable_rows := np.flatnonzero(self._mixed(not_null))):
            counts = self._count(values, codes, weight, fillable_rows)
            null_rows = fillable_rows[~not_null[fillable_rows]]
            group_ids, dense_ids = _factorize(counts.group, len(self.members))
            dictionaries.append(counts._replace(group=dense_ids).leaders().lowest())
            filled_codes[null_rows] = (
                len(values)
                + len(fallback_values)
                + np.searchsorted(group_ids, self.ids[null_rows])
            )
        return pa.DictionaryArray.from_arrays(
            filled_codes, pa.concat_arrays(dictionaries)
        )

    def merge(self, column: str, func: str) -> pa.Array:
        """Return each group's 'sum', 'min' or 'max' of a numeric column, or null if all null."""
        group_ids = self.ids[_is_not_null(self.rows[column])]
        values = self.rows[column].drop_null().to_numpy()
        if func == "sum":
            result = np.zeros(len(self.members), np.result_type(values, np.int64))
        else:
            result = np.zeros(len(self.members), values.dtype)
            result[group_ids] = values
        with np.errstate(invalid="ignore", over="ignore"):
            _REDUCERS[func].at(result, group_ids, values)
        return pa.array(result, mask=np.bincount(group_ids, minlength=len(result)) == 0)
