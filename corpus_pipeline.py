"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, including extra ones. Every stage accepts an empty DataFrame. See the
operators' docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    length,
    split,
    transform,
    xxhash64,
)

from landfall.llm.frames import (
    hint_shuffle_hash,
    lean_settings,
    read_corpus_table,
    stage,
    exclude_documents,
)
from landfall.llm.jobs import SOURCE_WEIGHTS, build_packing_layout
from landfall.llm.line_dedup import remove_repeated_chunks
from landfall.llm.mixing import apply_mix, plan_mix
from landfall.llm.quality import evaluate_quality
from landfall.llm.similarity import find_redundant_documents
from landfall.sources.scratch import release, scratch_scope
from landfall.sources.store import Store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outside their perplexity band.

    Null and empty texts count as too short. Duplicates of a passing text are all kept. Rows with
    the same id, including a null id, are all dropped if any of them fails.
    """
    return exclude_documents(docs, evaluate_quality(docs).where("NOT kept"))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents that end up blank.

    Null and empty texts count as blank. Rows with the same id and text are cleaned identically and
    are not deduplicated against each other.
    """
    cleaned_df = remove_repeated_chunks(docs).where(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _get_raw_documents(docs: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that match a document in `docs` by id and contain all of its lines."""
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    hashes_df = hint_shuffle_hash(docs.select("doc_id", line_hashes.alias("left")))
    joined_df = raw_df.select("doc_id", "text").join(hashes_df, "doc_id")
    return stage(
        joined_df.where(array_size(array_except("left", line_hashes)) == 0).drop("left")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Line dedup has already removed the text that a near duplicate shared with its original, so both
    the current and the raw texts are compared, and a duplicate in either is dropped. Null and empty
    texts and rows without an id are kept. Rows with the same id are kept or dropped together.
    """
    raw_df = _get_raw_documents(docs, read_corpus_table(spark, sf_dir, "documents"))
    raw_duplicates_df = stage(find_redundant_documents(raw_df))
    release(raw_df)
    return exclude_documents(
        docs, raw_duplicates_df.union(find_redundant_documents(docs))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their `doc_id`.

    Null is treated as its own source, null and empty texts have zero weight, and identical rows get
    the same sampling decision.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize each row and pack its pieces into training sequences, keeping duplicates apart.

    A null or empty text yields only the end token. A very long text is split into multiple pieces.
    """
    return build_packing_layout(docs, output=output)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing layout.

    If `output` is set, the `sequences` table with its token ids is committed there. Each stage's
    result is materialized for the next stage, and deleted once that stage has written its own.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    stage_store = Store(spark)
    for _, stage_fn in STAGES:
        options = {"output": output} if stage_fn is pack_sequences else {}
        with scratch_scope(spark), lean_settings(spark):
            df = stage_store.write("rows", stage_fn(spark, df, sf_dir, **options))
        stage_store.commit()
        stage_store.expire()
    return df
