import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from landfall.llm import jobs
from landfall.sources.scratch import materialize
from landfall.sources.store import Store
from landfall.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    passage = "\n".join(generator.lines(5))
    short_text = generator.line(50)
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        doc_id: generator.line(90) for doc_id in range(100, 250)
    }
    texts |= {
        300: f"{generator.line()}\n{passage}",
        301: f"{passage}\n{generator.line()}",
        302: passage,
    }
    texts |= {400: generator.altered(texts[100], 1), 401: short_text, 402: short_text}
    # Line dedup removes this near-duplicate's first half; the rest survives due to added spaces.
    lines = generator.lines(12)
    near_duplicate_lines = [
        *lines[:6],
        *(line + " " * (n % 2) for n, line in enumerate(lines[6:], 1)),
        "the end",
    ]
    texts |= {500: "\n".join(lines), 501: "\n".join(near_duplicate_lines)}
    rows = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))

    stage_outputs, current_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        assert current_df.dtypes == docs_df.dtypes
        stage_outputs.append(current_df.collect())
    filtered, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert set(texts) - set(filtered) == set(range(len(EDGE_CASE_TEXTS)))
    assert set(filtered - line_deduped) == {302}
    assert [row.doc_id for row in stage_outputs[1] if passage in row.text] == [300]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert set(line_deduped - near_deduped) == {400, 402, 501}
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2

    pieces = corpus_pipeline.STAGES[-1][1](spark, current_df, "").collect()
    assert Counter(piece.doc_id for piece in pieces) == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(
    spark, tmp_path_factory, with_siblings, name
):
    def check_stage(name: str) -> None:
        generator = TextGenerator(2)
        data_dir = str(tmp_path_factory.mktemp(name))
        long_text = "\n".join(f"the same words on line {n}" for n in range(20_000))
        rows = [
            *enumerate(EDGE_CASE_TEXTS),
            *((n, generator.line(90)) for n in range(100, 130)),
        ]
        rows += [
            *[(200, generator.line(90))] * 2,
            (None, generator.line(90)),
            (300, long_text),
        ]
        docs_df = create_documents_df(spark, [(*row, None, None) for row in rows])
        # The stored table has other text for these IDs; that must not mark the inputs as duplicates.
        documents(spark, ["all the same"] * 400).write.parquet(
            table_path(data_dir, "documents")
        )

        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
        output_docs_df = (
            result_df.where("piece = 0") if name == "packing" else result_df
        )
        actual = Counter(row.doc_id for row in output_docs_df.collect())
        dropped_ids = {
            "quality_rules": [*range(len(EDGE_CASE_TEXTS)), 300],
            "line_dedup": range(3),
        }
        assert actual == Counter(
            doc_id for doc_id, _ in rows if doc_id not in dropped_ids.get(name, ())
        )
        assert name == "packing" or result_df.dtypes == docs_df.dtypes

    with_siblings(check_stage)


def test_sample_is_packed_into_sequences_without_near_duplicates(
    spark, sample, tmp_path
):
    pieces = corpus_pipeline.run(spark, sample, str(tmp_path)).collect()
    class_by_doc = dict(
        jobs.near_duplicate_classes(spark, sample).drop("n_links").collect()
    )
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert (
        len({class_by_doc[doc_id] for doc_id in packed_doc_ids})
        == len(packed_doc_ids)
        > 500
    )
    assert len(
        {(piece.doc_id, piece.piece, piece.sequence_id) for piece in pieces}
    ) == len(pieces)

    sequences_df = Store(spark, str(tmp_path)).read("sequences")
    sequences = dict(sequences_df.select("sequence_id", "ids").collect())
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
