"""Jobs that run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `embeddings` (vec_id, embedding)
and `pages` (page_id, url, html). Every job does a full scan of its input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    concat,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from landfall.functions.literals import double_array_sql
from landfall.llm import license_rules, warc
from landfall.llm.chunk_table import encode_texts
from landfall.llm.clustering import Clustering
from landfall.llm.frames import read_corpus_table, stage
from landfall.llm.licenses import scan_licenses
from landfall.llm.line_dedup import remove_repeated_chunks
from landfall.llm.mixing import plan_mix, report_mix
from landfall.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from landfall.llm.quality import evaluate_quality
from landfall.llm.similarity import find_duplicate_classes
from landfall.llm.token_counts import count_tokens
from landfall.llm.url_filter import RULE_SCHEMA, apply_url_rules
from landfall.llm.vector_search import PivotIndex
from landfall.llm.vectors import quantize
from landfall.llm.whitening import whiten
from landfall.sources.store import publish
from landfall.sources.tables import create_local_dataframe

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def mix_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report the words sampled from each document for a data mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return report_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, seed=seed))


def _read_quantized_vectors(
    spark: SparkSession, data_dir: str, steps: int
) -> DataFrame:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", quantize("embedding", steps).alias("vector"))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    steps: int = 64,
) -> DataFrame:
    """Find the top k matches for each embedding whose id is a multiple of `query_every`."""
    index = PivotIndex.build(_read_quantized_vectors(spark, data_dir, steps))
    queries = index.entries.where(col("vec_id") % query_every == 0)
    return index.search(queries.selectExpr("vec_id AS query_id", "vector"), k)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping first occurrences. Return each text and its removal counts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs, report="removed").selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS n_removed_chunks",
        "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS n_removed_lines",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and its link count."""
    return find_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filters."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def build_packing_layout(
    docs: DataFrame, tokenizer: str = PACKING_TOKENIZER, output: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum in place of its token ids.

    If `output` is set, also assemble the ids and publish them there as the `sequences` table.
    """
    pieces = tokenize_and_split(docs, tokenizer).withColumn("ids_crc32", crc32("ids"))
    if output is None:
        return pack_pieces(pieces.drop("ids"))
    packed = stage(pack_pieces(pieces))
    publish("sequences", assemble_sequences(packed), output)
    return packed.drop("ids")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return the layout of all documents packed into 2048-token training sequences."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the three base phrases."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), license_rules.RULES
    )
    base_detections = F.filter(
        "detections", lambda d: d["rule"] < len(license_rules.BASE_PHRASES)
    )
    return scanned.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def archive_and_list_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    archived = warc.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive)
    payload_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": warc.sha1_base32("payload"),
    }
    return warc.read_archive(archived, payload_columns).select(
        warc.parse_page_id(warc.header_field("WARC-Record-ID")).alias("page_id"),
        *payload_columns,
        warc.header_field("WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.header_field("WARC-Refers-To")).alias("refers_to"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 8,
    dimensions: int = 64,
    iterations: int = 10,
    steps: int = 1024,
    seed: int = 3,
) -> DataFrame:
    """Return each embedding's cluster and squared distance, with inertia and a centroid hash."""
    vectors = _read_quantized_vectors(spark, data_dir, steps)
    clustering = Clustering.fit(vectors, k, dimensions, iterations, seed)
    clusters = stage(clustering.clusters())
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        _array_sha256("centroid").alias("centroid_sha256"),
    )
    # Safe to broadcast: one small row for each of the k clusters.
    joined = clustering.assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def _array_sha256(column: str) -> Column:
    return sha2(array_join(col(column).cast("array<string>"), ","), 256)


def round_trip_pieces(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = encode_texts(docs, model, and_decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _array_sha256("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
    return stage(digests)


def _scaled_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Compute the exact squared distance to the mean times `count` squared. Null on overflow."""
    values = vectors.select(posexplode("vector"))
    sums = sorted(
        values.groupBy("pos").agg(F.sum(col("col").cast("decimal(28)"))).collect()
    )
    means = ", ".join(
        "array({}L, {}L)".format(*divmod(int(total), count)) for _, total in sums
    )
    diff = f"try_subtract(try_multiply({count}L, try_subtract(nvl(x, 0), mean[0])), mean[1])"
    diffs = f"zip_with(vector, CAST(array({means}) AS array<array<long>>), (x, mean) -> {diff})"
    return expr(
        f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )


def whiten_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 32,
    steps: int = 64,
    shift: int = 10**6,
) -> DataFrame:
    """Return each embedding's whitened components, with explained variance and whitening error."""
    shifted = transform("vector", lambda x: x + shift)
    vectors = _read_quantized_vectors(spark, data_dir, steps).withColumn(
        "vector", shifted
    )
    result = whiten(vectors, components)
    deviation = _scaled_squared_deviation(
        result.given.table.select("row.vector"), result.given.count
    )
    with_deviation = result.rows().select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return with_deviation.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(result.given.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(expr(double_array_sql(result.whitening.explained)), "pos").alias(
            "explained"
        ),
        lit(result.identity_error()).alias("identity_error"),
    )


JOBS = (
    document_quality,
    dedup_lines,
    near_duplicate_classes,
    mix_sources,
    pack_documents,
    document_token_counts,
    document_licenses,
    page_url_verdicts,
    archive_and_list_pages,
    round_trip_pieces,
    nearest_embeddings,
    cluster_embeddings,
    whiten_embeddings,
)
