import functools
import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from landfall.llm import jobs
from landfall.llm.arrays import pack, unpack
from landfall.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    sum_of_squares_placement,
)
from landfall.llm.pre_tokens import PieceEncoder, piece_encoder, read_tokenizer
from landfall.llm.token_counts import count_tokens, build_frequent_length_table
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
)
from tests.support import physical_plan, collect_sorted_tuples

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\u00a0\u2003\u3000aZ9'.,|<>_é字İΣ\u0301\u0338\u2581\x00🙂",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "x" * 30,
    ),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@functools.cache
def encoder(name: str) -> PieceEncoder:
    return piece_encoder(read_tokenizer(name))


@functools.cache
def sentencepiece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer(SENTENCEPIECE_MODEL))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    if name == SENTENCEPIECE_MODEL:
        return sentencepiece_model().encode(text or "")
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_by_pieces(
    text_encoder: PieceEncoder, texts: list[str | None]
) -> list[list[int]]:
    pieces = text_encoder.cut(pa.array(texts, pa.string()))
    distinct_pieces, _, codes = pieces.distinct(np.arange(pieces.offsets[-1]))
    encoded = text_encoder.encode(distinct_pieces)
    return [
        [token for code in text_codes for token in encoded[code]]
        for text_codes in np.split(codes, pieces.offsets[1:-1])
    ]


@pytest.mark.parametrize(
    "name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER, SENTENCEPIECE_MODEL]
)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_pieces(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(read_tokenizer(jobs.COUNTING_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    fallback_encoder = piece_encoder(json.dumps(tokenizer_config))
    text = "one, two\nthree"
    assert encode_by_pieces(fallback_encoder, [text]) == [
        fallback_encoder.tokenizer.encode(text).ids
    ]


def test_sentencepiece_encoder_splits_text_into_words():
    pieces = encoder(SENTENCEPIECE_MODEL).cut(pa.array(["one  two one "]))
    assert pieces.distinct(np.arange(4))[0] == [b" one", b"  two", b" "]


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_integer_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, SENTENCEPIECE_MODEL])
def test_token_counts_match_reference_with_small_lookup_table_and_cache(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b\n\n<|endoftext|>",
        *TextGenerator(1).lines(50),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (99, TextGenerator(2).line(200_000)),
    ]
    docs_df = create_documents_df(spark, rows)
    counts_df = count_tokens(
        docs_df,
        name,
        build_frequent_length_table(docs_df, name, entries=8),
        cache_slots=64,
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    )


def test_broadcast_table_contains_most_frequent_pre_tokens(spark):
    name = jobs.COUNTING_TOKENIZER
    table = build_frequent_length_table(
        documents(spark, [" kokomi" * 9 + " rare", " kokomi once"]), name, 1
    )
    lengths, missing = table.get(encoder(name).cut(pa.array([" kokomi rare"])).keys)
    assert (lengths[0], missing.tolist()) == (
        len(reference_token_ids(name, " kokomi")),
        [1],
    )


def test_sample_token_counts_match_reference_without_shuffle(spark, sample):
    counts_df = jobs.document_token_counts(spark, sample)
    texts = load_sample_texts(sample)
    assert "Exchange" not in physical_plan(counts_df)
    lengths = {
        doc_id: len(reference_token_ids(jobs.COUNTING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    assert collect_sorted_tuples(counts_df) == sorted(
        (doc_id, len(texts[doc_id].encode()), length, length > 1024)
        for doc_id, length in lengths.items()
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: dict[int, int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for length, sequence_id, offset in zip(
        lengths, *sum_of_squares_placement(np.array(lengths), 12)
    ):
        costs = {
            s: sum_of_squares(gaps | {s: gap - length})
            for s, gap in gaps.items()
            if gap >= length
        }
        assert (
            costs[sequence_id] == min(costs.values())
            if costs
            else sequence_id not in gaps
        )
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = 12 - offset - length


def assert_gapless(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_packing_is_lossless_and_near_optimal(spark, sample):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample).items()):
        token_ids = np.array(
            [*reference_token_ids(jobs.PACKING_TOKENIZER, text), 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    pieces = jobs.pack_documents(spark, sample).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        assert_gapless(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048 + 1
    )


def test_sequences_preserve_token_ids_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TextGenerator(3).lines(40)]),
        (None, "no id"),
        (4, "two words"),
    ]
    pieces_df = tokenize_and_split(
        create_documents_df(spark, rows), jobs.PACKING_TOKENIZER, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_pieces=16)
    packed_pieces = packed_df.collect()
    assert_gapless(packed_pieces, 64)
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        pack_pieces(pieces_df.repartition(2), 64, 16)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    expected = {
        doc_id: [*reference_token_ids(jobs.PACKING_TOKENIZER, text), 0]
        for doc_id, text in rows
    }
    assert sum(piece.length for piece in packed_pieces) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )
    for piece in packed_pieces:
        actual = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        assert actual.tolist() == expected[piece.doc_id][piece.start :][:64]


def test_duplicate_pieces_never_share_a_sequence(spark):
    rows = [
        (doc_id, 0, 1 + doc_id % 7)
        for doc_id in range(90)
        for _ in range(1 + doc_id % 3)
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "doc_id long, piece int, length long"
    )
    packed_pieces = pack_pieces(pieces_df, capacity=32).collect()
    assert len({(piece.doc_id, piece.sequence_id) for piece in packed_pieces}) == len(
        rows
    )
    assert assert_gapless(packed_pieces, 32) <= sum(row[2] for row in rows) / 32 + 3


def test_long_text_is_packed_without_truncation(spark):
    text = TextGenerator(4).line(150_000)
    pieces = sorted(
        jobs.build_packing_layout(create_documents_df(spark, [(1, text)])).collect()
    )
    token_ids = np.array([*reference_token_ids(jobs.PACKING_TOKENIZER, text), 0], "<u4")
    expected = [
        zlib.crc32(token_ids[start : start + 2048])
        for start in range(0, len(token_ids), 2048)
    ]
    assert [piece.ids_crc32 for piece in pieces] == expected


def test_rejects_oversized_piece(spark):
    pieces_df = create_local_dataframe(
        spark, [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack_pieces(pieces_df, capacity=8).collect()


def test_empty_corpus_returns_no_tokens(spark):
    assert count_tokens(documents(spark, []), jobs.COUNTING_TOKENIZER).isEmpty()
    assert jobs.build_packing_layout(documents(spark, [])).isEmpty()
