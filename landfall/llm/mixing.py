"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, plus a second time with
probability 0.4. The cube method (Deville and Tillé, 2004) rounds these inclusion probabilities to 0
or 1. Its flight phase is an unbiased random walk that preserves the source's expected word and
document counts. Its landing phase rounds the few undecided probabilities by exhaustive search.
"""

import functools
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from landfall.llm.frames import hint_shuffle_hash, stage
from landfall.operators.lookup import Lookup
from landfall.operators.ranking import with_rank, with_running_totals
from landfall.sources.tables import create_local_dataframe

WORD = r"[^\x20\x09-\x0D]+"
GROUP_DOCUMENTS = 4096
LANDING_DOCUMENTS = 12

_LARGEST_FIRST_STEPS = 48
_ROUNDING_TOLERANCE = 1e-9
# Landing-phase cost of being off by one document, as a fraction of the mean words per document.
_DOCUMENT_PENALTY = 0.05

Weights = Mapping[str | None, float] | Sequence[float]


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction until a probability reaches 0 or 1.

    The random choice is weighted so that every probability keeps its expected value.
    """
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / abs(directions)).min(
            axis=1
        )
        backward = (np.where(directions > 0, probs, 1 - probs) / abs(directions)).min(
            axis=1
        )
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
        abs(updated.round()),
        updated,
    )


def _min_norm_direction(totals: np.ndarray, probs: np.ndarray) -> np.ndarray | None:
    """Return the minimum weighted-norm null-space direction whose first component is 1, or None."""
    others = totals[1:] / np.maximum(totals[0], 1)
    first = totals[0] / np.maximum(totals[0], 1)
    weighted = others * (probs[1:] * (1 - probs[1:]))[:, None]
    adjustments = -weighted @ np.linalg.lstsq(others.T @ weighted, first)[0]
    return (
        np.insert(adjustments, 0, 1)
        if np.allclose(adjustments @ others, -first, 0, _ROUNDING_TOLERANCE)
        else None
    )


def _triple_directions(totals: np.ndarray) -> np.ndarray:
    """Return a direction orthogonal to the word and document counts of each document triple."""
    word_counts = totals[..., 0]
    doc_counts = totals[..., 1]
    directions = np.cross(word_counts, doc_counts)
    is_parallel = ~directions.any(axis=1)
    directions[is_parallel] = np.cross(doc_counts[is_parallel], [0, 0, 1])
    return directions


def run_flight_phase(
    totals: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most `LANDING_DOCUMENTS` of `probs` to 0 or 1, preserving `probs @ totals`.

    `totals` has a row of word and document counts per probability, largest first. The largest
    documents are resolved first and balanced against all the others, because the small landing
    phase could not compensate for one of them.
    """
    probs = probs.copy()
    for _ in range(_LARGEST_FIRST_STEPS):
        if len(undecided := _undecided_indices(probs)) <= LANDING_DOCUMENTS:
            break
        if (
            direction := _min_norm_direction(totals[undecided], probs[undecided])
        ) is None:
            break
        probs[undecided] = _random_walk_step(
            probs[None, undecided], direction[None], rng
        )[0]
    while len(undecided := _undecided_indices(probs)) > LANDING_DOCUMENTS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - LANDING_DOCUMENTS)
        ].reshape(-1, 3)
        probs[triples] = _random_walk_step(
            probs[triples], _triple_directions(totals[triples]), rng
        )
    return probs


def run_landing_phase(totals: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Round the remaining undecided probabilities to minimize the weighted error in the totals."""
    undecided = _undecided_indices(probs)
    rounded = probs.copy()
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = abs((roundings - probs[undecided]) @ totals[undecided])
    total_words, total_docs = totals.sum(axis=0)
    costs = errors @ [1, _DOCUMENT_PENALTY * max(total_words / total_docs, 1)]
    rounded[undecided] = roundings[costs.argmin()]
    return rounded


def _sample_group(group: pa.Table, seed: int) -> pa.Table:
    ordered = group.sort_by([("size", "descending"), ("fingerprint", "ascending")])
    row_counts = ordered["rows"].to_numpy()
    totals = np.column_stack(
        [ordered["size"].to_numpy() * row_counts, row_counts]
    ).astype(float)
    group_hash = int(ordered["fingerprint"].to_numpy().view(np.uint64).sum())
    probs = run_flight_phase(
        totals, ordered["chance"].to_numpy(), np.random.default_rng([seed, group_hash])
    )
    if ordered["groups"][0].as_py() == 1:
        probs = run_landing_phase(totals, probs)
    return ordered.set_column(
        ordered.column_names.index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    units: DataFrame, max_groups: int, group_documents: int, seed: int
) -> DataFrame:
    """Run the flight phase per group, repeatedly merging undecided units into fewer groups.

    The landing phase runs once a source is down to a single group.
    """
    fan_in = max(2, group_documents // LANDING_DOCUMENTS)
    decided_dfs = []
    while True:
        bucketed = units.withColumn("group", pmod("fingerprint", "groups"))
        grouped = bucketed.groupBy("source", "group")
        sampled = stage(
            grouped.applyInArrow(
                lambda group: _sample_group(group, seed), bucketed.schema.toNullable()
            )
        )
        decided_dfs.append(sampled.where("chance IN (0, 1)"))
        if max_groups <= 1:
            return functools.reduce(lambda acc, df: acc.unionByName(df), decided_dfs)
        undecided = sampled.where("chance NOT IN (0, 1)")
        units = undecided.withColumn("groups", ceil(col("groups") / fan_in))
        max_groups = -(-max_groups // fan_in)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
        return Lookup.over(weights_df, ["source"]).join(sources).fillna({"weight": 0.0})
    cycle = lit([float(weight) for weight in weights])
    ranked = with_rank(sources, [asc_nulls_last("source")])
    return ranked.withColumn("weight", cycle[(col("rank") - 1) % len(weights)]).drop(
        "rank"
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, total_weight: float
) -> float:
    """Solve for the words per unit of weight that use up `budget`, subject to per-source caps.

    This is water-filling: sources saturate in order of cap / weight. Capping too few or too many
    underestimates the rate for the rest, so the solution is the maximum over all cutoffs.
    """
    running_totals = with_running_totals(
        sources.where("weight > 0"),
        [col("cap") / col("weight"), col("source")],
        {"caps": col("cap"), "weights": col("weight")},
    )
    remaining_words = budget - (col("caps") - col("cap"))
    remaining_weight = greatest(
        total_weight - (col("weights") - col("weight")), col("weight")
    )
    return (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )


def _fingerprint() -> Column:
    return xxhash64("doc_id", isnull("source"), "source", "text")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code-point order, nulls last. A budget of `scale` times the corpus
    word count is allocated by weight. Each target is capped at `max_copies` times the source's
    size, and the excess is redistributed to the other sources by weight.

    Returns `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`,
    `source`, `copies`, and a `fingerprint` used in the join key. The result depends only on the
    rows and the seed. Each task holds about `group_documents` documents regardless of source size.

    A null source is treated as its own source, null text has size 0, and null ids pass through.
    Rows with the same id, source and text produce one result row that applies to each of them.
    Other columns are ignored. Documents are never split, whatever their length. Size ties are
    broken by fingerprint, and the first of several equal-cost roundings is used. Empty input
    produces no rows.
    """
    size = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = docs.select(
        "doc_id", "source", _fingerprint().alias("fingerprint"), size.alias("size")
    )
    units = stage(doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")))
    sources = units.groupBy("source").agg(
        expr("sum(size * rows) AS source_size"),
        ceil(count("*") / group_documents).alias("groups"),
    )
    with_caps = sources.withColumn("cap", col("source_size") * float(max_copies))
    sources = stage(_with_weights(with_caps, weights))
    corpus_stats = sources.agg(F.sum("source_size"), F.sum("weight"), F.max("groups"))
    total_words, total_weight, max_groups = corpus_stats.first()
    words_per_weight = _solve_words_per_weight(
        sources, scale * (total_words or 0), total_weight or 0.0
    )
    target = least("cap", words_per_weight * col("weight")).alias("target")
    targets = Lookup.over(
        sources.select("source", "source_size", "groups", target), ["source"]
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    with_probs = targets.join(units).withColumn("chance", rate - floor(rate))
    copies = (floor(rate) + col("chance")).cast("int")
    return _draw_balanced_sample(
        with_probs, max_groups or 0, group_documents, seed
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * copies).alias("taken"),
        "source",
        copies.alias("copies"),
        "fingerprint",
    )


def _key(fingerprint: Column) -> Column:
    return struct("doc_id", fingerprint.alias("fingerprint")).alias("key")


def report_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one `plan` row per row of `docs`, so that `taken` sums to the mix's word count."""
    keyed_plan = hint_shuffle_hash(plan.select(_key(col("fingerprint")), "*"))
    return (
        docs.select(_key(_fingerprint()))
        .join(keyed_plan, "key")
        .drop("key", "fingerprint")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan` specifies, preserving all columns."""
    copy_counts = hint_shuffle_hash(
        plan.where("copies > 0").select(_key(col("fingerprint")), "copies")
    )
    selected = docs.select(_key(_fingerprint()), struct("*").alias("row")).join(
        copy_counts, "key"
    )
    return selected.select(inline(array_repeat("row", col("copies"))))
