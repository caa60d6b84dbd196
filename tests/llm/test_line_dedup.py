from collections import Counter
from itertools import groupby, pairwise

import xxhash

from landfall.llm import jobs
from landfall.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
)
from tests.support import collect_sorted_tuples


def run_line_dedup(spark, texts: list[list[str]], **options: int) -> list[list[str]]:
    deduped_df = remove_repeated_chunks(
        documents(spark, map("\n".join, texts)), **options
    )
    return [
        text.split("\n")
        for _, text in collect_sorted_tuples(deduped_df.select("doc_id", "text"))
    ]


def reference_chunks(run: list[str]) -> list[range]:
    """Split a run of previously seen lines before each local minimum of the rolling hash."""
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in run
    ]
    rolling = [
        None,
        *((a * 1_103_515_245 + b) % (2**31 - 1) for a, b in pairwise(hashes)),
    ]
    boundaries = [
        n
        for n in range(2, len(run) - 1)
        if rolling[n] < min(rolling[n - 1], rolling[n + 1])
    ]
    return (
        [range(*span) for span in pairwise([0, *boundaries, len(run)])]
        if len(run) > 1
        else []
    )


def reference_line_dedup(texts: list[list[str]]) -> list[list[str]]:
    """Remove repeated chunks in plain Python. Assumes the texts have no blank lines."""
    first_seen, chunks, candidates = {}, [], set()
    for doc_id, lines in enumerate(texts):
        first_positions = [
            first_seen.setdefault(line, (doc_id, i)) for i, line in enumerate(lines)
        ]
        origins = [
            (source_id, source_line - i)
            for i, (source_id, source_line) in enumerate(first_positions)
        ]
        for is_repeat, indices in groupby(
            range(len(lines)), lambda n: first_positions[n] < (doc_id, n)
        ):
            run = list(indices) if is_repeat else []
            for chunk in reference_chunks([lines[n] for n in run]):
                start, stop = run[chunk[0]], run[chunk[-1]] + 1
                chunks.append((doc_id, start, stop))
                alignments = (
                    (doc_id, 0),
                    max(origins[start:stop]),
                    max(origins[n] for n in run),
                )
                candidates |= {
                    (d, start + shift, stop + shift)
                    for d, shift in alignments
                    if start + shift >= 0
                }
    earliest = {
        tuple(texts[d][a:b]): (d, a, b) for d, a, b in sorted(candidates, reverse=True)
    }
    removed = {
        (d, n) for d, a, b in set(chunks) - set(earliest.values()) for n in range(a, b)
    }
    return [
        [line for n, line in enumerate(lines) if (doc_id, n) not in removed] or [""]
        for doc_id, lines in enumerate(texts)
    ]


def test_random_corpus_matches_reference_implementation(spark):
    generator = TextGenerator(7)
    texts = [generator.lines(30)]
    for _ in range(300):
        texts.append([])
        for source in generator.random.choices(texts[:-1], k=3):
            start, length, n_new_lines = (
                generator.random.randrange(n) for n in (len(source), 9, 2)
            )
            texts[-1] += [
                *source[start : start + length + 1],
                *generator.lines(n_new_lines),
            ]
    expected = reference_line_dedup(texts)
    assert 0.1 < sum(map(len, expected)) / sum(map(len, texts)) < 0.5
    assert run_line_dedup(spark, texts) == expected


def test_keeps_only_first_occurrence_of_passage(spark):
    generator = TextGenerator(1)
    a, b, c, d, e, f, g, h, short_line = generator.lines(9)
    pair = generator.lines(2)
    repeated = generator.lines(3)
    paragraph = generator.line(51)
    texts = [
        [a, *pair, b, paragraph, c, short_line],
        [short_line, d, "", *pair, "", e, paragraph],
        [*repeated, f, *repeated, g],
        pair,
        [pair[0], "", pair[1], h],
        [short_line, paragraph, short_line],
        [short_line, paragraph, short_line],
    ]
    assert run_line_dedup(spark, texts[:2]) == [
        texts[0],
        [short_line, d, "", "", e, paragraph],
    ]
    assert run_line_dedup(spark, texts, passage_words=50) == [
        texts[0],
        [short_line, d, "", "", e],
        [*repeated, f, g],
        [""],
        texts[4],
        [short_line, short_line],
        [""],
    ]


def test_chunk_boundaries_resynchronize_after_shift(spark):
    passage = TextGenerator(2).lines(200)
    shifted = [passage[shift:] for shift in range(6)]
    reversed_text, first_copy, *later_copies = run_line_dedup(
        spark, [passage[::-1], *shifted]
    )
    assert first_copy == passage == reversed_text[::-1]
    assert all(len(lines) <= 8 for lines in later_copies)


def test_removes_excerpts_at_any_offset(spark):
    generator = TextGenerator(4)
    original = generator.lines(12)
    excerpts = [
        original[start:stop] for start in range(11) for stop in range(start + 2, 13)
    ]
    quoting_texts = [
        [generator.line(), *excerpt, generator.line()] for excerpt in excerpts
    ]
    assert run_line_dedup(
        spark, [original, original, *quoting_texts, *quoting_texts]
    ) == [
        original,
        [""],
        *([text[0], text[-1]] for text in quoting_texts),
        *([""] for _ in quoting_texts),
    ]


def test_fully_removes_duplicates_of_composite_texts(spark):
    generator = TextGenerator(5)
    line_pool = generator.lines(30)
    composites = [
        generator.random.sample([*line_pool, *generator.lines(6)], 9) for _ in range(40)
    ]
    deduped = run_line_dedup(spark, [line_pool, *composites, *composites])
    assert set().union(*deduped[:41]) == set().union(line_pool, *composites)
    assert deduped[41:] == [[""]] * 40


def test_collapses_consecutive_duplicate_lines(spark):
    repeated_line, last_line = TextGenerator(6).lines(2)
    assert run_line_dedup(spark, [[*[repeated_line] * 9, last_line]]) == [
        [repeated_line, last_line]
    ]


def test_preserves_edge_case_rows_and_deduplicates_hot_passage(spark):
    generator = TextGenerator(3)
    hot_passage, short_text, long_text = (
        "\n".join(generator.lines(count)) for count in (3, 3, 20_000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, f"line {doc_id}\n{hot_passage}") for doc_id in range(100, 400)),
        *[(500, short_text)] * 2,
        (500, "another text\nunder that id"),
        (600, long_text),
        (601, long_text),
        (None, hot_passage),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = remove_repeated_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_changes = {doc_id: f"line {doc_id}" for doc_id in range(100, 400)} | {
        601: ""
    }
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        (doc_id, expected_changes.get(doc_id, text)) for doc_id, text in rows
    )


def test_removes_only_duplicate_lines_from_sample(spark, sample):
    input_texts = load_sample_texts(sample)
    output_rows = jobs.dedup_lines(spark, sample).collect()
    retained_lines = {line for row in output_rows for line in row.text.split("\n")}
    assert all(
        line in retained_lines
        for text in input_texts.values()
        for line in text.split("\n")
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(input_texts.items(), reverse=True)
    }
    for row in output_rows:
        text = input_texts[row.doc_id]
        assert (row.text == text) == (row.n_removed_chunks == 0)
        if first_id_by_text[text] != row.doc_id and "\n" in text.strip():
            assert not row.text.strip()


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, []), report="removed").isEmpty()
