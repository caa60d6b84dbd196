import math
from collections import Counter

import numpy as np
import pytest

from landfall.llm import jobs
from landfall.llm.frames import read_corpus_table
from landfall.llm.kneser_ney import UNKNOWN_WORDS, estimate_discounts
from landfall.llm.language_model import LanguageModel
from landfall.llm.quality import QualityRules, evaluate_quality, text_statistics
from landfall.sources.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
    split_words,
)
from tests.support import collect_sorted_tuples


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_bigrams(text: str | None) -> list[tuple]:
    return list(zip([None, *split_words(text)], [*split_words(text), None]))


def reference_discounts(counts: Counter) -> list[float]:
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2])
    return [
        0,
        1 - 2 * y * n[2] / n[1],
        2 - 3 * y * n[3] / n[2],
        3 - 4 * y * n[4] / n[3],
    ]


def reference_kneser_ney_bits(
    text: str, corpus: list[str], leave_one_out: bool
) -> float:
    """Return surprisal in bits under interpolated modified Kneser-Ney, recomputing counts per word."""

    def smoothed_prob(
        counts: Counter, word: str, discounts: list[float], lower_order_prob: float
    ) -> float:
        if not counts.total():
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discounts[min(counts[word], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    corpus_bigrams = Counter(
        bigram for doc in corpus for bigram in extract_bigrams(doc)
    )
    bigram_discounts = reference_discounts(corpus_bigrams)
    unigram_discounts = reference_discounts(Counter(word for _, word in corpus_bigrams))
    bits = 0
    uniform_prob = 1 / (len({word for _, word in corpus_bigrams}) + UNKNOWN_WORDS)
    for context, word in extract_bigrams(text):
        bigrams = corpus_bigrams - Counter({(context, word): leave_one_out})
        unigram_prob = smoothed_prob(
            Counter(second for _, second in bigrams),
            word,
            unigram_discounts,
            uniform_prob,
        )
        next_word_counts = Counter(
            {second: n for (first, second), n in bigrams.items() if first == context}
        )
        bits -= math.log2(
            smoothed_prob(next_word_counts, word, bigram_discounts, unigram_prob)
        )
    return bits


def test_text_statistics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b",
        "a b c",
        "a b c",
        TextGenerator(1).line(300_000),
    ]
    stats_df = text_statistics(documents(spark, texts)).drop(
        "lang", "n_spoken", "key", "bands"
    )
    assert collect_sorted_tuples(stats_df) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_small_corpus_falls_back_to_fixed_discounts():
    assert estimate_discounts(np.array([0, 7, 0, 0, 0])).tolist() == [0, 0.5, 1, 1.5]
    assert estimate_discounts(np.array([0, 6, 3, 2, 1])) == pytest.approx(
        [0, 0.5, 1, 2]
    )


@pytest.mark.parametrize(
    "frequent_one_in", [1, 200, 10**6], ids=["shards", "both", "broadcast"]
)
def test_surprisal_matches_reference_kneser_ney(spark, frequent_one_in):
    generator = TextGenerator(6)
    corpus = [generator.line(60) for _ in range(12)]
    held_out = [generator.line(30), "never seen", "ba"]
    for texts, leave_one_out in ((corpus[:3], True), (held_out, False)):
        model = LanguageModel.fit(
            documents(spark, [*corpus, None, ""]), leave_one_out, shards=19
        )
        surprisal_df = model.surprisal(
            documents(spark, [*texts, None]), frequent_one_in
        )
        expected = [
            reference_kneser_ney_bits(text, corpus, leave_one_out) for text in texts
        ]
        assert [
            bits for _, bits in collect_sorted_tuples(surprisal_df)
        ] == pytest.approx(expected, abs=0.05)


def test_unknown_words_do_not_collide_with_large_vocabulary(spark):
    words_expr = "transform(sequence(1, 1000), n -> concat('w', 1000 * id + n))"
    model = LanguageModel.fit(
        spark.range(3000).selectExpr(f"array_join({words_expr}, ' ') AS text")
    )
    assert model.entries == (3_000_000 + 1) + 3000 * 1001
    texts = [f"unknown{i}" for i in range(1000)]
    surprisal_counts = Counter(
        row.bits for row in model.surprisal(documents(spark, texts)).collect()
    )
    assert list(surprisal_counts.values()) == [1000]


def test_shards_scale_with_word_count_and_encoding_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr("landfall.llm.language_model.SHARD_WORDS", 20)
    monkeypatch.setattr("landfall.llm.pair_counts.CODED_WORDS", 5)
    generator = TextGenerator(6)
    corpus = [generator.line(60) for _ in range(12)]
    model = LanguageModel.fit(documents(spark, corpus), words=720)
    assert model.ngrams.count() == 36
    expected = reference_kneser_ney_bits(corpus[0], corpus, False)
    actual = model.surprisal(documents(spark, corpus[:1])).first()
    assert actual.bits == pytest.approx(expected, abs=0.05)


def test_saved_model_scores_another_corpus(spark, tmp_path):
    generator = TextGenerator(6)
    store = Store(spark, str(tmp_path))
    training_texts = [generator.line(60) for _ in range(12)]
    text = generator.line(60)
    LanguageModel.fit(documents(spark, training_texts)).save(store)
    store.commit()
    model = LanguageModel.load(Store(spark, str(tmp_path)))
    (result,) = evaluate_quality(documents(spark, [text]), model=model).collect()
    assert result.perplexity == pytest.approx(
        2 ** (reference_kneser_ney_bits(text, training_texts, False) / 60), 1e-3
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    simple_gen = TextGenerator(5, ["ba", "ko"])
    varied_gen = TextGenerator(6)
    noise = TextGenerator(7, [f"{a}{b}" for a in "qxzw" for b in "jvkf"]).vocabulary[
        100:180
    ]
    phrases = [" ".join(f"field{n}.{word}" for word in range(15)) for n in range(24)]
    rows = [
        *((doc_id, simple_gen.line(80), "aa", "web") for doc_id in range(300)),
        *((doc_id, varied_gen.line(80), None, None) for doc_id in range(300, 600)),
        *(
            (n, " ".join(varied_gen.random.sample(phrases, 4)), None, "web")
            for n in range(600, 680)
        ),
        (700, " ".join(noise), None, "web"),
        (701, varied_gen.line(80), "aa", "web"),
        (702, " | ".join(varied_gen.vocabulary[30:110]), None, "web"),
        (703, None, "aa", "web"),
        (704, varied_gen.line(49), None, "web"),
        *[(800, varied_gen.line(80), None, "web")] * 2,
        (None, varied_gen.line(80), None, "web"),
    ]
    results = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    outlier_ids = {
        row.doc_id for row in results if not row.kept and not row.base_failed
    }
    assert outlier_ids == {*range(600, 680), 700, 701, 702}
    assert {703, 704} <= {
        row.doc_id for row in results if row.base_failed and not row.kept
    }


def test_heavily_duplicated_texts_are_kept_and_do_not_skew_perplexity_bounds(
    spark, either_plan
):
    generator = TextGenerator(8)
    exact_dup_text, near_dup_text, dup_row_text = (
        generator.line(100) for _ in range(3)
    )
    texts = [generator.line(100) for _ in range(100)]
    texts += [
        *[exact_dup_text] * 5000,
        *(generator.altered(near_dup_text, 1) for _ in range(5000)),
    ]
    rows = [*enumerate(texts), *[(-1, dup_row_text)] * 1000]
    assert evaluate_quality(create_documents_df(spark, rows)).where(
        "kept"
    ).count() == len(rows)


def test_long_text_is_scored_without_truncation(spark):
    generator = TextGenerator(9)
    noise = " ".join(f"noise{i}" for i in range(60_000))
    texts = [generator.line(100_000), f"{generator.line(100_000)} {noise}"]
    texts += [generator.line(100) for _ in range(50)]
    results_df = evaluate_quality(
        documents(spark, texts), QualityRules(max_repeat_percent=100)
    )
    assert collect_sorted_tuples(results_df.where("NOT kept").select("doc_id")) == [
        (1,)
    ]


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample):
    results = {
        row.doc_id: row for row in jobs.document_quality(spark, sample).collect()
    }
    for doc_id, text in load_sample_texts(sample).items():
        n_words, *_, n_repeated = counts = reference_counts(text)
        assert results[doc_id][1:7] == (
            *counts,
            n_words < 50 or 2 * n_repeated > n_words,
        )
    labels = read_corpus_table(spark, sample, "labels").collect()
    labeled_results = [(row.quality, results[row.doc_id]) for row in labels]
    assert (
        np.mean(
            [r.kept for is_good, r in labeled_results if is_good and not r.base_failed]
        )
        > 0.98
    )
    assert np.mean([r.kept for is_good, r in labeled_results if not is_good]) < 0.2


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
