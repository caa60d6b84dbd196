"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are exact duplicates, represented by the smallest id.
2. Representatives that match in a band of their MinHash signatures share an LSH bucket. Large
   buckets are split into blocks, and each pair of blocks forms a tile, which avoids task skew.
3. Within a tile, signatures are compared a few values at a time. A pair is pruned once its
   posterior probability of reaching the threshold falls below the tolerance (Satuluri and
   Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. The remaining pairs are verified on their full shingle sets.

Candidate pairs are never materialized as rows. A document has one row per tile, with a bitmap of
its candidate partners in that tile.

Near duplicates in oversized buckets are first compared with a hub document.
`find_duplicate_classes` then counts guaranteed links without comparing those pairs, and
`find_redundant_documents` skips all pairs that are already known to be connected.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
)

from landfall.llm import minhash
from landfall.llm.arrays import (
    concat_ranges,
    run_offsets,
    slice_by_weight,
    iter_text_blocks,
)
from landfall.llm.components import connected_components
from landfall.llm.frames import hint_shuffle_hash, stage, with_duplicate_key_totals
from landfall.operators.lookup import Lookup

_PAIRS_AT_ONCE = 2**16
_SKETCH_SCHEMA = (
    "doc_id long, fingerprint long, digest binary, size long, bands array<long>"
)
_CANDIDATE_SCHEMA = "doc_id long, tile long, position long, partners binary"


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width, similarity threshold, pruning tolerance and block size limits.

    A pair of similarity s shares no band with probability (1 - s**4)**32. That is 5e-8 at 0.8 and
    2e-4 at 0.7, so thresholds much lower than that would miss links.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    block_documents: int = 512
    block_shingles: int = 2**19

    def blocks(self, documents: Column, shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and total shingle counts."""
        blocks_by_shingles = least(shingles / self.block_shingles, documents)
        return ceil(greatest(documents / self.block_documents, blocks_by_shingles))


class _VerifiedPairs(NamedTuple):
    """The verified pairs of one tile, as indices into `doc_ids`."""

    doc_ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    valid_docs = docs.where("doc_id IS NOT NULL")
    return valid_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS fingerprint", "text"
    )


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Compute one shingle digest, shingle count and signature per id, skipping wordless texts."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            all_sets = minhash.build_shingle_sets(block["text"], width)
            if nonempty_sets := [shingles for shingles in all_sets if len(shingles)]:
                has_shingles = pa.array([len(shingles) > 0 for shingles in all_sets])
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].filter(has_shingles),
                        "fingerprint": block["fingerprint"].filter(has_shingles),
                        "digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in nonempty_sets
                        ],
                        "size": [len(shingles) for shingles in nonempty_sets],
                        "bands": list(minhash.compute_signatures(nonempty_sets)),
                    }
                )

    sketches = _fingerprint_texts(docs).mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    min_sketch = F.min(struct("fingerprint", "digest", "size", "bands")).alias("sketch")
    return sketches.groupBy("doc_id").agg(min_sketch).select("doc_id", "sketch.*")


def _collapse_duplicates(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representatives' sketches."""
    sketches = stage(_compute_sketches(docs, width))
    digests = sketches.select("doc_id", "fingerprint", "digest")
    grouped = with_duplicate_key_totals(
        digests, "digest", "doc_id", {"first": (F.min, "doc_id")}, "left"
    )
    members = stage(
        grouped.selectExpr(
            "doc_id",
            "coalesce(first, doc_id) AS representative",
            "coalesce(members, 1) AS copies",
            "fingerprint",
        )
    )
    return members, sketches.join(
        members.where("doc_id = representative"), "doc_id", "left_semi"
    )


def _bucket(value: str, band: Column | int) -> Column:
    """Hash `value` to a bucket key, storing the band index in the low bits to save a column."""
    return (xxhash64(value).bitwiseAND(-minhash.BANDS) + band).alias("bucket")


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    banded = representatives.select(
        "doc_id", "size", posexplode("bands").alias("band", "value")
    )
    entries = banded.select("doc_id", "size", _bucket("value", col("band")))
    return with_duplicate_key_totals(
        entries, "bucket", "doc_id", {"shingles": (F.sum, "size")}
    )


def _is_oversized_bucket(settings: JoinSettings) -> Column:
    """Return whether an entry's bucket needs more than one block."""
    return settings.blocks(col("members"), col("shingles")) > 1


def _assign_blocks(shared: DataFrame, settings: JoinSettings) -> DataFrame:
    """Hash each entry to block `own` of its bucket, to be paired with all blocks below `reach`."""
    num_blocks = settings.blocks(col("members"), col("shingles"))
    block_id = pmod(xxhash64("doc_id"), num_blocks)
    return shared.select(
        "doc_id", "bucket", block_id.alias("own"), num_blocks.alias("reach")
    )


def _assign_separate_blocks(entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign blocks like `_assign_blocks`, but put `settled` entries in separate blocks.

    Settled blocks are paired only with unsettled blocks.
    """
    unsettled = (~col("settled")).cast("long")
    flagged = entries.withColumns(
        {"loose": unsettled, "loose_size": unsettled * col("size")}
    )
    totals = {f"all_{name}": (F.sum, name) for name in ("size", "loose", "loose_size")}
    shared = with_duplicate_key_totals(flagged, "bucket", "doc_id", totals).where(
        "all_loose > 0"
    )
    unsettled_blocks = settings.blocks(col("all_loose"), col("all_loose_size"))
    settled_blocks = settings.blocks(
        expr("members - all_loose"), expr("all_size - all_loose_size")
    )
    settled = col("settled")
    doc_hash = xxhash64("doc_id")
    block_id = when(
        settled, unsettled_blocks + pmod(doc_hash, settled_blocks)
    ).otherwise(pmod(doc_hash, unsettled_blocks))
    block_limit = when(settled, unsettled_blocks).otherwise(
        unsettled_blocks + settled_blocks
    )
    return shared.select(
        "doc_id", "bucket", block_id.alias("own"), block_limit.alias("reach")
    )


def _select_hubs(shared: DataFrame, settings: JoinSettings) -> DataFrame:
    """Select the most central member of each document's oversized buckets as its `hub`.

    Centrality is the total size of a document's oversized buckets: the larger they are, the closer
    the document is to the content that its near duplicates share.
    """
    oversized = shared.where(_is_oversized_bucket(settings))
    centrality = F.sum("members").over(Window.partitionBy("doc_id")).alias("company")
    scored = oversized.select(
        "doc_id", "size", "bucket", struct(centrality, "doc_id").alias("rating")
    )
    with_bucket_hub = with_duplicate_key_totals(
        scored, "bucket", "doc_id", {"best": (F.max, "rating")}
    )
    return with_bucket_hub.groupBy("doc_id", "size").agg(F.max("best").alias("hub"))


def _build_star_buckets(hubs: DataFrame) -> DataFrame:
    """Build one bucket per hub, pairing its documents with the hub but not with each other."""
    leaves = hubs.where("doc_id != hub.doc_id")
    centers = hubs.join(leaves.select("hub.doc_id").distinct(), "doc_id", "left_semi")
    leaf_entries = leaves.select(
        "doc_id", "size", _bucket("hub.doc_id", 0), expr("true AS settled")
    )
    return leaf_entries.union(
        centers.select("doc_id", "size", _bucket("doc_id", 0), lit(False))
    )


def _find_hub_members(hubs: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return documents that are their own `hub` or are linked to it by a (`low`, `high`) edge."""
    edge_keys = {
        "low": least("doc_id", "hub.doc_id"),
        "high": greatest("doc_id", "hub.doc_id"),
    }
    similar = (
        hubs.withColumns(edge_keys)
        .join(hub_edges, list(edge_keys), "left_semi")
        .drop(*edge_keys)
    )
    return similar.unionByName(hubs.where("doc_id = hub.doc_id")).select(
        "doc_id", "hub"
    )


def _with_settled(shared: DataFrame, attached: DataFrame) -> DataFrame:
    """Return all bucket entries, flagging those attached to the bucket's main hub as `settled`."""
    buckets_by_doc = shared.groupBy("doc_id", "size").agg(
        collect_list("bucket").alias("buckets")
    )
    entries = buckets_by_doc.join(attached, "doc_id", "left").selectExpr(
        "doc_id", "size", "hub", "explode(buckets) AS bucket"
    )
    with_main_hub = with_duplicate_key_totals(
        entries, "bucket", "doc_id", {"main": (F.max, "hub")}
    )
    return with_main_hub.selectExpr(
        "doc_id", "size", "bucket", "(hub = main) IS TRUE AS settled"
    )


def _replicate_to_tiles(
    representatives: DataFrame, assignments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Replicate each signature to all of its tiles, then partition and sort by tile."""
    assignment_list = collect_list(struct("bucket", "own", "reach")).alias("seats")
    assigned = representatives.join(
        assignments.groupBy("doc_id").agg(assignment_list), "doc_id"
    )
    members = assigned.select("doc_id", "bands", *extra_columns, inline("seats"))
    block_id = col("own")
    paired = members.selectExpr("*", "explode(sequence(0, reach - 1)) AS other")
    tiled = paired.select(
        xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other")).alias(
            "tile"
        ),
        signum(block_id - col("other")).cast("long").alias("side"),
        pmod("bucket", lit(minhash.BANDS)).cast("byte").alias("band"),
        "doc_id",
        "bands",
        *extra_columns,
    )
    return tiled.repartition("tile").sortWithinPartitions("tile", "side", "doc_id")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(run_offsets(rows["tile"].to_numpy())[-2])
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _prune_candidates(rows: pa.RecordBatch, min_matches: list[int]) -> pa.RecordBatch:
    """Prune each tile's pairs and return the rows still paired, with a bitmap of later partners.

    If `rows` has a `core` column, pairs within the same core are skipped.
    """
    offsets = run_offsets(rows["tile"].to_numpy())
    sizes = np.diff(offsets)
    row_indices = np.arange(len(rows))
    start = np.repeat(offsets[:-1], sizes)
    stop = np.repeat(offsets[1:], sizes)
    # A block against itself (side 0) pairs each row with those after it. Otherwise the rows of the
    # lower block (side -1) are paired with those of the higher one, which follow them.
    side = rows["side"].to_numpy()
    lower_block_sizes = np.repeat(
        np.add.reduceat(side < 0, offsets[:-1], dtype=np.int64), sizes
    )
    first_partner = np.select(
        [side == 0, side < 0], [row_indices + 1, start + lower_block_sizes], stop
    )
    bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1).T.copy()
    band_indices = rows["band"].to_numpy()
    counts = stop - first_partner
    cores = rows["core"].to_numpy() if "core" in rows.column_names else None

    bitmaps = np.zeros((len(rows), sizes.max() // 8 + 1), np.uint8)
    is_candidate = np.zeros(len(rows), bool)
    for chunk in slice_by_weight(counts, _PAIRS_AT_ONCE):
        pairs = np.repeat(row_indices[chunk], counts[chunk]), concat_ranges(
            first_partner[chunk], counts[chunk]
        )
        if cores is not None:
            pairs = np.compress(cores[pairs[0]] != cores[pairs[1]], pairs, axis=1)
        left, right = minhash.prune_candidate_pairs(
            bands, band_indices, *pairs, min_matches
        )
        is_candidate[left] = is_candidate[right] = True
        byte, bit = np.divmod(right - start[right], 8)
        np.add.at(
            bitmaps.ravel(),
            left * bitmaps.shape[1] + byte,
            (128 >> bit).astype(np.uint8),
        )
    partners = [bitmap.tobytes().rstrip(b"\0") for bitmap in bitmaps[is_candidate]]
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].filter(is_candidate),
            "tile": rows["tile"].filter(is_candidate),
            "position": (row_indices - start)[is_candidate],
            "partners": pa.array(partners, pa.binary()),
        }
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[_VerifiedPairs]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for block in iter_text_blocks(batches):
            columns = "tile", "position", "doc_id", "copies", "partners"
            shingle_sets = minhash.build_shingle_sets(block["text"], settings.width)
            yield from zip(*(block[name].to_pylist() for name in columns), shingle_sets)

    for _, tile_rows in itertools.groupby(iter_shingled_rows(), lambda row: row[0]):
        by_position = {position: fields for _, position, *fields in tile_rows}
        doc_ids, copies, partners, shingle_sets = zip(*by_position.values())
        bitmaps = np.array(partners).view(np.uint8).reshape(len(shingle_sets), -1)
        left, positions = np.nonzero(np.unpackbits(bitmaps, axis=1))
        right = np.searchsorted(list(by_position), positions)
        similarity = minhash.jaccard(shingle_sets, left, right)
        if (is_match := similarity >= settings.threshold).any():
            pairs = left[is_match], right[is_match], similarity[is_match]
            yield _VerifiedPairs(np.array(doc_ids), np.array(copies), *pairs)


def _summarize_links(links: _VerifiedPairs) -> np.ndarray:
    """Return each linked document's id, link count and smallest connected id within the tile."""
    src = np.append(links.left, links.right)
    dst = np.append(links.right, links.left)
    counts = np.bincount(src, links.copies[dst], len(links.doc_ids)).astype(np.int64)
    component_ids = links.doc_ids.copy()
    while (component_ids[links.left] != component_ids[links.right]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
    return np.stack([links.doc_ids, counts, component_ids])[:, counts > 0]


@dataclass(frozen=True)
class SimilarityJoin:
    """The candidates of a similarity join. `classes` and `pairs` verify them and return results.

    Words are split on ASCII whitespace and compared exactly. A text of fewer than `width` words
    is a single shingle. A null or wordless text has no shingles and matches nothing. Rows that
    share an id are deduplicated to one deterministically chosen text. Rows with a null id are
    dropped, and other columns are ignored. Texts are never truncated, the threshold is inclusive,
    and empty input returns no rows.

    `members` maps each `doc_id` to its `representative` and its duplicate group's size, `copies`.
    """

    docs: DataFrame
    settings: JoinSettings
    members: DataFrame
    candidates: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, settings: JoinSettings = JoinSettings()) -> Self:
        """Sketch all documents, collapse exact duplicates, and prune the candidate pairs."""
        members, representatives = _collapse_duplicates(docs, settings.width)
        assignments = _assign_blocks(_shared_buckets(representatives), settings)
        return cls.within(
            _replicate_to_tiles(representatives, assignments), docs, settings, members
        )

    @classmethod
    def within(
        cls,
        tiles: DataFrame,
        docs: DataFrame,
        settings: JoinSettings,
        members: DataFrame,
    ) -> Self:
        """Build a join restricted to the representatives that are paired in `tiles`."""
        representatives = members.where("doc_id = representative")
        min_matches = minhash.min_matches_per_round(
            settings.threshold, settings.tolerance
        )

        def prune_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _rebatch_by_tile(batches):
                yield _prune_candidates(rows, min_matches)

        tile_entries = collect_list(struct("tile", "position", "partners")).alias(
            "places"
        )
        entries_by_doc = (
            tiles.mapInArrow(prune_batches, _CANDIDATE_SCHEMA)
            .groupBy("doc_id")
            .agg(tile_entries)
        )
        candidates = stage(
            entries_by_doc.join(representatives, "doc_id").drop("representative")
        )
        return cls(docs, settings, members.drop("fingerprint"), candidates)

    def pairs(self) -> DataFrame:
        """Return each link between representatives once, with `doc_id` < `other_id`.

        The `similarity` column holds the pair's Jaccard similarity.
        """
        settings = self.settings

        def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for links in _verify_candidates(batches, settings):
                low, high = np.sort(
                    [links.doc_ids[links.left], links.doc_ids[links.right]], axis=0
                )
                yield pa.record_batch(
                    [low, high, links.similarity], ["id", "other", "similarity"]
                )

        schema = "doc_id long, other_id long, similarity double"
        return self._texts_by_tile().mapInArrow(emit_pairs, schema)

    def tile_links(self) -> DataFrame:
        """Return one row per tile and linked `representative`.

        `links` is its link count and `anchor` is the smallest connected id, both within the tile.
        """
        settings = self.settings

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for summaries in itertools.batched(
                map(_summarize_links, _verify_candidates(batches, settings)), 256
            ):
                yield pa.record_batch(
                    list(np.hstack(summaries)), ["id", "links", "anchor"]
                )

        schema = "representative long, links long, anchor long"
        return self._texts_by_tile().mapInArrow(count_links, schema)

    def classes(self, known: DataFrame | None = None) -> DataFrame:
        """Return each id's `class_id` (the smallest id in its connected component) and `n_links`.

        `n_links` counts the other documents directly similar to it, including exact duplicates.
        `known` adds links that no tile covers, in the format of `tile_links`.
        """
        all_links = stage(
            self.tile_links() if known is None else self.tile_links().union(known)
        )
        roots = connected_components(all_links.select("representative", "anchor"))
        totals = all_links.groupBy("representative").agg(F.sum("links").alias("links"))
        linked = stage(
            totals.join(roots.toDF("representative", "root"), "representative", "left")
        )
        # Both sides are materialized, so adaptive execution can split a skewed duplicate group.
        known = self.members.join(linked, "representative", "left")
        ids = _fingerprint_texts(self.docs).select("doc_id").distinct()
        return ids.join(known, "doc_id", "left").selectExpr(
            "doc_id",
            "coalesce(root, representative, doc_id) AS class_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        )

    def _texts_by_tile(self) -> DataFrame:
        texts = _fingerprint_texts(self.docs)
        candidate_ids = Lookup.over(self.candidates.select("doc_id"), ["doc_id"])
        if candidate_ids.is_small:
            # Filter out non-candidate texts before the shuffle.
            texts = candidate_ids.join(texts, "left_semi")
        candidate_texts = texts.join(
            hint_shuffle_hash(self.candidates), ["doc_id", "fingerprint"]
        )
        tiled = candidate_texts.select("doc_id", "copies", "text", inline("places"))
        return tiled.repartition("tile").sortWithinPartitions("tile", "position")


def find_duplicate_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Compute `SimilarityJoin.classes` with fewer comparisons in large near-duplicate clusters.

    The result is the same, including for edge cases. Jaccard distance is a metric, so documents
    within half the maximum distance of a hub (its core) are all similar to each other, and their
    link counts follow from the core's size. All other pairs are pruned and verified as usual. The
    cost of a core is linear in its size, but near duplicates outside it are still compared with
    the whole cluster.
    """
    members, representatives = _collapse_duplicates(docs, settings.width)

    def build_join(*tile_args: DataFrame | str) -> SimilarityJoin:
        return SimilarityJoin.within(
            _replicate_to_tiles(*tile_args), docs, settings, members
        )

    shared = stage(_shared_buckets(representatives))
    if (hubs := stage(_select_hubs(shared, settings))).isEmpty():
        return build_join(representatives, _assign_blocks(shared, settings)).classes()
    hub_edges = build_join(
        representatives,
        _assign_separate_blocks(stage(_build_star_buckets(hubs)), settings),
    ).pairs()
    core_edges = hub_edges.where(col("similarity") > (1 + settings.threshold) / 2)
    core_members = _find_hub_members(
        hubs, stage(core_edges.selectExpr("doc_id AS low", "other_id AS high"))
    )
    weighted_members = stage(
        core_members.join(members.select("doc_id", "copies"), "doc_id")
    )
    totals = {"core": (F.min, "doc_id"), "documents": (F.sum, "copies")}
    cores = stage(with_duplicate_key_totals(weighted_members, "hub", "doc_id", totals))

    # A core's id is a member's id, so a document without a core can safely default to its own id.
    with_core = representatives.join(cores.select("doc_id", "core"), "doc_id", "left")
    # A single-block bucket is already one tile, and pruning skips its same-core pairs.
    is_oversized = _is_oversized_bucket(settings)
    entries = stage(
        _with_settled(shared.where(is_oversized), cores.select("doc_id", "hub"))
    )
    assignments = _assign_separate_blocks(entries, settings).union(
        _assign_blocks(shared.where(~is_oversized), settings)
    )
    residual_join = build_join(
        with_core.withColumn("core", coalesce("core", "doc_id")), assignments, "core"
    )
    return residual_join.classes(
        cores.selectExpr("doc_id", "documents - copies", "core")
    )


def find_redundant_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id` and `class_id` for every document except the smallest id in each class.

    Classes match those of `SimilarityJoin`, including for nulls and duplicate rows. Documents in
    an oversized bucket are first compared with a hub. Those similar to the same hub are already
    connected and are not compared with each other. All other pairs are compared, so no class is
    split, and the cost is linear in the number of near duplicates of a text.
    """
    members, representatives = _collapse_duplicates(docs, settings.width)

    def build_join(entries: DataFrame) -> SimilarityJoin:
        tiles = _replicate_to_tiles(
            representatives, _assign_separate_blocks(stage(entries), settings)
        )
        return SimilarityJoin.within(tiles, docs, settings, members)

    shared = stage(_shared_buckets(representatives))
    hubs = stage(_select_hubs(shared, settings))
    hub_edges = stage(
        build_join(_build_star_buckets(hubs))
        .pairs()
        .selectExpr("doc_id AS low", "other_id AS high")
    )
    residual_join = build_join(
        _with_settled(shared, _find_hub_members(hubs, hub_edges))
    )
    roots = connected_components(
        hub_edges.union(residual_join.tile_links().drop("links"))
    )
    with_root = members.join(
        roots.toDF("representative", "root"), "representative", "left"
    )
    doc_classes = with_root.selectExpr(
        "doc_id", "coalesce(root, representative) AS class_id"
    )
    return doc_classes.where("doc_id != class_id")
