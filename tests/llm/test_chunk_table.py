import random
import struct
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from landfall.llm import chunk_table, jobs
from landfall.llm.arrays import from_varints, to_varints
from landfall.llm.chunk_table import ChunkTable, decode_ids, encode_texts
from landfall.llm.jobs import PIECE_MODEL
from landfall.llm.pre_tokens import read_tokenizer
from landfall.sources.store import Store
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
    sha256_hex,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = (*"   ▁▁\n\n\r\t;{}aé字🙂\0� ▀", " " * 17, "the", "<s>", "<0x0A>", "12")


def load_reference_tokenizer(model_path: str = PIECE_MODEL) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer(model_path))


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def assert_matches_reference_ids(
    encoded_df, rows: list[tuple], model_path: str = PIECE_MODEL
) -> None:
    tokenizer = load_reference_tokenizer(model_path)
    actual = Counter((doc_id, tuple(ids)) for doc_id, ids in encoded_df.collect())
    assert actual == Counter(
        (doc_id, tuple(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "frequent_bytes", [0, 500, 2**20], ids=["joined", "both", "broadcast"]
)
def test_token_ids_match_sentencepiece(spark, as_if_huge, frequent_bytes):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generate_random_texts(1500),
                TextGenerator(1).line(60_000),
                *["z" * 2000] * 40,
            ]
        )
    )
    rows += [
        *rows[5:8],
        (5, "another text under that id"),
        (None, "no id"),
        (None, "none either"),
    ]
    docs_df = create_documents_df(spark, rows)
    table = ChunkTable.build(docs_df, PIECE_MODEL, frequent_bytes=frequent_bytes)
    assert (
        sum(array.nbytes for array in table.frequent.value.values()) <= frequent_bytes
    )
    assert_matches_reference_ids(table.encode(docs_df), rows)


def test_table_deduplicates_chunks_and_rejects_unknown_ones(spark):
    table = ChunkTable.build(
        documents(spark, ["to be  or\nnot to be"] * 50), PIECE_MODEL
    )
    actual = [
        (chunk.decode(), count)
        for chunk, count, _ in collect_sorted_tuples(table.entries)
    ]
    assert actual == [("\nnot", 50), ("▁be", 100), ("▁to", 100), ("▁▁or", 50)]
    with pytest.raises(Exception, match="not built from"):
        table.encode(documents(spark, ["to see"])).collect()


def serialize_piece(text: str) -> bytes:
    piece = (
        bytes([0x0A, len(text.encode())])
        + text.encode()
        + b"\x15"
        + struct.pack("<f", 0)
    )
    return bytes([0x0A, len(piece)]) + piece


@pytest.mark.parametrize(
    "fields",
    [serialize_piece("a▁"), b"\x1a\x04\x18\x00\x20\x01"],
    ids=["a piece that crosses a mark", "trimming and no leading mark"],
)
def test_model_variants_match_sentencepiece(spark, tmp_path, fields):
    (path := tmp_path / "altered.model").write_bytes(
        read_tokenizer(PIECE_MODEL) + fields
    )
    rows = list(enumerate(["a cat  a dog ", *generate_random_texts(300)]))
    assert load_reference_tokenizer(str(path)).encode(
        rows[0][1]
    ) != load_reference_tokenizer().encode(rows[0][1])
    assert_matches_reference_ids(
        encode_texts(create_documents_df(spark, rows), str(path)), rows, str(path)
    )


def test_extending_saved_table_segments_only_new_chunks(spark, tmp_path, monkeypatch):
    store = Store(spark)
    segmented_chunks = []
    original_segmented = chunk_table._segmented
    ChunkTable.build(documents(spark, ["to be or"] * 2), PIECE_MODEL).save(store)
    store.commit()

    def spy_segmented(chunks_df, model):
        segmented_chunks.extend(row.chunk.decode() for row in chunks_df.collect())
        return original_segmented(chunks_df, model)

    monkeypatch.setattr(chunk_table, "_segmented", spy_segmented)
    new_rows = [(1, "not to be"), (2, None), (None, "字🙂")]
    loaded_table = ChunkTable.load(Store(spark, store.location), PIECE_MODEL)
    table = loaded_table.extended(create_documents_df(spark, new_rows))
    assert sorted(segmented_chunks) == ["▁not", "▁字🙂"]
    counts = {chunk.decode(): count for chunk, count, _ in table.entries.collect()}
    assert counts == {"▁to": 3, "▁be": 3, "▁or": 2, "▁not": 1, "▁字🙂": 1}
    rows = [(0, "to be or"), *new_rows]
    assert_matches_reference_ids(table.encode(create_documents_df(spark, rows)), rows)

    (path := tmp_path / "other.model").write_bytes(
        read_tokenizer(PIECE_MODEL) + serialize_piece("a▁")
    )
    with pytest.raises(ValueError, match="not segmented by"):
        ChunkTable.load(store, str(path))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer()
    id_lists = [None, [], *(rng.choices(range(400), k=6) for _ in range(200))]
    input_df = with_clashing_columns(
        create_local_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    )
    decoded_df = decode_ids(input_df.selectExpr("*", "1 AS text"), PIECE_MODEL)
    assert decoded_df.columns == [*input_df.drop("ids").columns, "text"]
    assert [row[-1] for row in collect_sorted_tuples(decoded_df)] == [
        tokenizer.decode(ids or []) for ids in id_lists
    ]


def test_varint_round_trip():
    values = np.array(
        [0, 127, 128, 2**14 - 1, 2**14, 2**21, 2**28, 2**32 - 1], np.uint32
    )
    offsets = np.array([0, 0, 3, 3, 8, 8])
    actual = from_varints(to_varints(values, offsets))
    assert [array.tolist() for array in actual] == [values.tolist(), offsets.tolist()]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_corpus_without_chunks_round_trips(spark, texts):
    decoded_df = decode_ids(
        encode_texts(documents(spark, texts), PIECE_MODEL), PIECE_MODEL
    )
    assert collect_sorted_tuples(decoded_df) == [
        (doc_id, "") for doc_id in range(len(texts))
    ]


def test_sample_digests_match_sentencepiece(spark, sample):
    tokenizer = load_reference_tokenizer()
    ids_by_doc = {
        doc_id: tokenizer.encode(text)
        for doc_id, text in load_sample_texts(sample).items()
    }
    assert collect_sorted_tuples(jobs.round_trip_pieces(spark, sample)) == sorted(
        (doc_id, len(ids), sha256_hex(ids), sha256_hex(tokenizer.decode(ids)))
        for doc_id, ids in ids_by_doc.items()
    )
