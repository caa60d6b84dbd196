import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import jobs
from landfall.llm.mixing import (
    LANDING_DOCUMENTS,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    report_mix,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    load_sample_texts,
    split_words,
)
from tests.support import collect_sorted_tuples


def heavy_tailed_totals(count: int) -> np.ndarray:
    sizes = np.sort(np.random.default_rng(1).lognormal(5, 1, count).round())[::-1]
    return np.column_stack([sizes, np.ones(count)])


def group_by_source(plan_rows: list) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in plan_rows:
        groups[row.source].append(row)
    return groups


@pytest.mark.parametrize(
    "totals", [heavy_tailed_totals(500), np.ones((99, 2)), np.tile([0.0, 1.0], (99, 1))]
)
def test_flight_phase_preserves_totals_and_leaves_few_documents_for_landing(totals):
    initial_probs = np.full(len(totals), 0.37)
    flight_probs = run_flight_phase(totals, initial_probs, np.random.default_rng(2))
    assert flight_probs @ totals == pytest.approx(initial_probs @ totals)
    assert np.count_nonzero(flight_probs % 1) <= LANDING_DOCUMENTS
    selection = run_landing_phase(totals, flight_probs)
    assert set(selection) == {0, 1}
    assert selection @ totals == pytest.approx(initial_probs @ totals, rel=0.02)


def test_flight_phase_preserves_inclusion_probabilities():
    totals = heavy_tailed_totals(90)
    rng = np.random.default_rng(3)
    mean = np.mean(
        [run_flight_phase(totals, np.full(90, 0.3), rng) for _ in range(300)], axis=0
    )
    assert mean == pytest.approx(0.3, abs=0.1)


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 100, "b": 590, "é": 50, None: 250}
    rows = [
        (doc_id, "w " * size, "en", source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_rows = plan_mix(create_documents_df(spark, rows), (5, 2, 1)).collect()
    # B and é are capped first. Source a would then get 328 of the remaining 820, so it is capped too.
    expected = {"B": 30, "a": 300, "b": 520 / 3, "é": 150, None: 1040 / 3}
    assert {row.source: row.target for row in plan_rows} == pytest.approx(expected)


def test_skewed_source_is_balanced_across_groups_deterministically(spark):
    sizes = np.random.default_rng(4).integers(1, 200, 1500).tolist()
    rows = [
        (i, "w " * size, "en", "hot" if i % 10 else None)
        for i, size in enumerate(sizes)
    ]
    rows += [(2000 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[1],
        rows[10],
        (None, "no id", "en", "hot"),
        (3000, None, "en", "wordless"),
    ]
    docs_df = create_documents_df(spark, rows)
    weights = {"hot": 3, None: 1, "wordless": 1}
    plan_df = plan_mix(docs_df, weights, group_documents=100)
    assert collect_sorted_tuples(plan_df) == collect_sorted_tuples(
        plan_mix(docs_df.repartition(5), weights, group_documents=100)
    )
    groups = group_by_source(report_mix(docs_df, plan_df).collect())
    assert {row.copies for row in groups["odd"]} == {0}
    for group in groups["hot"], groups[None]:
        rate = group[0].target / group[0].source_size
        assert {row.copies for row in group} == {int(rate), int(rate) + 1}
        assert sum(row.taken for row in group) == pytest.approx(group[0].target, abs=20)
        assert sum(row.copies for row in group) == pytest.approx(
            rate * len(group), abs=3
        )

    mixed_df = apply_mix(docs_df, plan_df)
    input_counts = Counter(row[0] for row in rows)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.copies * input_counts[row.doc_id] for row in plan_df.collect()}
    )


def test_small_sources_are_rounded_optimally(spark):
    rng = np.random.default_rng(5)
    sizes = {
        f"s{n}": rng.integers(1, 300, n).tolist() for n in (1, 2, 7, LANDING_DOCUMENTS)
    }
    sizes["long"] = [200_000, 150_000, 40, 0]
    rows = [(size, source) for source in sizes for size in sizes[source]]
    docs_df = create_documents_df(
        spark, [(n, "w " * size, "en", s) for n, (size, s) in enumerate(rows)]
    )
    weights = {source: sum(sizes[source]) * rng.uniform(0.6, 1.4) for source in sizes}
    for group in group_by_source(
        plan_mix(docs_df, weights, scale=1.4).collect()
    ).values():
        word_counts = np.array([row["size"] for row in group])
        rate = group[0].target / word_counts.sum()

        def rounding_cost(copies) -> float:
            errors = np.array(copies) - rate
            return abs(errors @ word_counts) + 0.05 * word_counts.mean() * abs(
                errors.sum()
            )

        roundings = itertools.product([int(rate), int(rate) + 1], repeat=len(group))
        assert rounding_cost([row.copies for row in group]) == pytest.approx(
            min(map(rounding_cost, roundings))
        )


def test_duplicate_rows_are_reported_separately_and_respect_cap(spark):
    docs_df = create_documents_df(
        spark, [(None, "w " * 5, "en", "a")] * 2 + [(1, "w " * 90, "en", "b")]
    )
    report_df = report_mix(docs_df, plan_mix(docs_df, {"a": 1}))
    assert collect_sorted_tuples(
        report_df.select("size", "source_size", "target", "taken")
    ) == [
        (5, 10, 30, 15),
        (5, 10, 30, 15),
        (90, 90, 0, 0),
    ]


def test_sample_mix_is_within_tolerance_of_targets(spark, sample):
    plan_rows = jobs.mix_sources(spark, sample).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in load_sample_texts(sample).items()
    }
    assert {row.doc_id: row["size"] for row in plan_rows} == sizes
    assert all(row.taken <= 3 * row["size"] for row in plan_rows)
    groups = group_by_source(plan_rows).values()
    assert sum(group[0].target for group in groups) == pytest.approx(
        sum(sizes.values())
    )
    for group in groups:
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.05
        )


def test_empty_corpus_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, (5, 2, 1))).isEmpty()
