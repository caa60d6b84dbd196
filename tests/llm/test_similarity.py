import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import jobs, minhash, similarity
from landfall.llm.components import connected_components
from landfall.llm.similarity import (
    JoinSettings,
    SimilarityJoin,
    find_duplicate_classes,
    find_redundant_documents,
)
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
    split_words,
)
from tests.support import physical_plan, collect_sorted_tuples


def brute_force_similar_pairs(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, text in sorted(texts.items())
        if (words := split_words(text))
    }
    pairs = (
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    jaccard = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in jaccard.items() if score >= 0.8}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    edges = brute_force_similar_pairs(texts)
    roots = reference_connected_components(texts, edges)
    return [
        (doc_id, roots[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in sorted(texts)
    ]


def brute_force_duplicates(texts: dict[int, str | None]) -> list[tuple[int, int]]:
    return [
        (doc_id, root)
        for doc_id, root, _ in brute_force_clusters(texts)
        if doc_id != root
    ]


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(block_documents=7, block_shingles=3000)],
    ids=["whole buckets", "tiles"],
)
def test_similarity_join_matches_brute_force(spark, settings):
    generator = TextGenerator(1)
    base = generator.line(150)
    long_text = generator.line(30_000)
    edit_chain = list(
        itertools.accumulate([2] * 8, generator.altered, initial=generator.line(150))
    )
    threshold_words = [f"w{i}" for i in range(20)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generator.altered(base, i % 6) for i in range(60)),
        *edit_chain,
        *(" ".join(threshold_words[:n_words]) for n_words in (16, 19, 20)),
        base.replace(" ", "\n "),
        long_text,
        generator.altered(long_text, 100),
        *generator.lines(30),
    ]
    random.Random(1).shuffle(texts)
    texts_by_id = dict(enumerate(texts, start=-5))
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[:30], (None, base)]
    join = SimilarityJoin.of(create_documents_df(spark, rows), settings)
    assert collect_sorted_tuples(join.classes()) == brute_force_clusters(texts_by_id)
    representatives = {
        row.representative: texts_by_id[row.representative]
        for row in join.members.collect()
    }
    assert collect_sorted_tuples(join.pairs()) == [
        (*pair, s) for pair, s in brute_force_similar_pairs(representatives).items()
    ]
    assert collect_sorted_tuples(
        find_redundant_documents(join.docs, settings)
    ) == brute_force_duplicates(texts_by_id)
    assert collect_sorted_tuples(
        find_duplicate_classes(join.docs, settings)
    ) == brute_force_clusters(texts_by_id)


def test_counts_dense_cluster_edges_with_bounded_text_replication(spark, monkeypatch):
    generator = TextGenerator(5)
    base = generator.line(300)
    cluster = [generator.altered(base, 1) for _ in range(320)]
    texts = [generator.altered(base, 6), *cluster, cluster[3], cluster[3]]
    replication_counts = []
    original_within = SimilarityJoin.within

    def spy_within(*args) -> SimilarityJoin:
        join = original_within(*args)
        replication_counts.extend(len(row.places) for row in join.candidates.collect())
        return join

    monkeypatch.setattr(SimilarityJoin, "within", spy_within)
    classes_df = find_duplicate_classes(
        documents(spark, texts), JoinSettings(block_documents=16)
    )
    assert collect_sorted_tuples(classes_df) == brute_force_clusters(
        dict(enumerate(texts))
    )
    # Comparing all block pairs would replicate each text to about 20 tiles in each of several LSH bands.
    assert len(cluster) <= sum(replication_counts) < 3 * len(cluster)


def test_dense_cluster_adds_no_shuffle_for_other_documents(spark, monkeypatch):
    generator = TextGenerator(6)
    base = generator.line(300)
    other_texts = [generator.line(300) for _ in range(10)]
    cluster = [generator.altered(base, 1) for _ in range(40)]
    texts = [
        *cluster,
        *other_texts,
        *(generator.altered(text, 1) for text in other_texts[:5]),
    ]
    reshuffled_ids = set()
    original_with_settled = similarity._with_settled
    plans, original_pairs = [], SimilarityJoin.pairs

    def spy_with_settled(shared, attached):
        reshuffled_ids.update(row.doc_id for row in shared.collect())
        return original_with_settled(shared, attached)

    def spy_pairs(join):
        plans.append(physical_plan(pairs_df := original_pairs(join)))
        return pairs_df

    monkeypatch.setattr(similarity, "_with_settled", spy_with_settled)
    monkeypatch.setattr(SimilarityJoin, "pairs", spy_pairs)
    classes_df = find_duplicate_classes(
        documents(spark, texts), JoinSettings(block_documents=16)
    )
    assert collect_sorted_tuples(classes_df) == brute_force_clusters(
        dict(enumerate(texts))
    )
    assert reshuffled_ids == set(range(len(cluster)))
    assert "LeftSemi, BuildRight" in plans[0]


def test_deduplicating_dense_cluster_verifies_few_pairs(spark, monkeypatch):
    generator = TextGenerator(4)
    base = generator.line(300)
    cluster = [generator.altered(base, 1) for _ in range(400)]
    # Most of the chain is too dissimilar to any hub; only its first edges connect it to the cluster.
    edit_chain = list(
        itertools.accumulate([5] * 4, generator.altered, initial=cluster[7])
    )[1:]
    texts = [generator.altered(base, 20), *edit_chain[::-1], *cluster]
    verified_pair_counts = []
    original_within = SimilarityJoin.within

    def spy_within(*args) -> SimilarityJoin:
        join = original_within(*args)
        for (bitmaps,) in join.candidates.select("places.partners").collect():
            verified_pair_counts.extend(
                int.from_bytes(bitmap).bit_count() for bitmap in bitmaps
            )
        return join

    monkeypatch.setattr(SimilarityJoin, "within", spy_within)
    duplicates_df = find_redundant_documents(
        documents(spark, texts), JoinSettings(block_documents=16)
    )
    assert collect_sorted_tuples(duplicates_df) == brute_force_duplicates(
        dict(enumerate(texts))
    )
    assert len(cluster) <= sum(verified_pair_counts) < 8 * len(cluster)


def test_sample_duplicate_classes_match_brute_force(spark, sample):
    assert collect_sorted_tuples(
        jobs.near_duplicate_classes(spark, sample)
    ) == brute_force_clusters(load_sample_texts(sample))


def test_posterior_matches_normalized_likelihood_tail():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**11 * (1 - grid) ** 5
    expected = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert minhash.posterior(11, 16, 0.8) == pytest.approx(expected, rel=1e-3)


def test_pruning_keeps_only_similar_pairs():
    generator = TextGenerator(2)
    base = generator.line(1000)
    texts = [
        base,
        *(generator.altered(base, n_edits) for n_edits in [20] * 200 + [120] * 200),
    ]
    bands = minhash.compute_signatures(minhash.build_shingle_sets(pa.array(texts), 5)).T
    candidates = np.arange(1, 401)
    min_matches = minhash.min_matches_per_round(0.8, JoinSettings.tolerance)
    _, retained = minhash.prune_candidate_pairs(
        bands, np.zeros(401), np.zeros(400, int), candidates, min_matches
    )
    assert retained.tolist() == list(range(1, 201))


def test_connected_components_of_shuffled_path_and_random_graph(spark):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)
    ] + [(7, 7)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    roots = reference_connected_components(itertools.chain(*edges), edges)
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_corpus_returns_no_classes(spark):
    assert SimilarityJoin.of(documents(spark, [])).classes().isEmpty()
    assert find_duplicate_classes(documents(spark, [])).isEmpty()
