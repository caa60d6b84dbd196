"""Quality filters: count-based rules for short and repetitive texts, and perplexity bands.

A language model trained on the corpus assigns much higher perplexity to gibberish than to prose,
and much lower to templates. Typical values vary by language, so each language has its own band.

The model would also memorize frequently repeated texts, and the band would then reject every copy.
Each cluster of exact and near duplicates is therefore counted once, and is left to deduplication.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    posexplode,
    xxhash64,
)

from landfall.llm import minhash
from landfall.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_blocks
from landfall.llm.frames import hint_shuffle_hash, lean_settings, stage
from landfall.llm.language_model import LanguageModel
from landfall.llm.words import WordHashes
from landfall.operators.lookup import Lookup
from landfall.sources.scratch import release

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
NEAR_DUPLICATE_WINDOW = 5
# A text is a near duplicate if it shares at least this many MinHash bands with lower-keyed texts.
# About 1 in 80,000 is missed at similarity 0.8, and 1 in 500 is wrongly flagged at similarity 0.3.
NEAR_DUPLICATE_BANDS = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_OR_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_PUNCTUATION = string.punctuation.encode()
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the band, which is in bits per word (log perplexity).

    The lower bound is `lower_share` times the language's median. The upper bound exceeds the median
    by `upper_spreads` times the median-to-upper-quartile gap, and by at least `upper_margin` bits.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lower_share: float = 0.2
    upper_spreads: float = 5.0
    upper_margin: float = 2.0


def _key() -> Column:
    return xxhash64("doc_id", "text").alias("key")


def _compute_minhash_bands(words: WordHashes) -> pa.ListArray:
    shingles = words.windows(NEAR_DUPLICATE_WINDOW)
    sets = list(filter(len, np.split(shingles.hashes, shingles.offsets[1:-1])))
    bands = minhash.compute_signatures(sets).ravel() if sets else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(minhash.BANDS * (words.counts > 0)), bands
    )


def _count_repeated_words(words: WordHashes, windows: WordHashes) -> np.ndarray:
    doc_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), windows.counts
    )
    window_keys = windows.hashes + doc_indices
    order = np.argsort(window_keys)
    dups = np.flatnonzero(np.diff(window_keys[order]) == 0)
    starts = concat_ranges(words.offsets[:-1], windows.counts)[
        order[np.append(dups, dups + 1)]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.offsets])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = WordHashes.of(block["text"])
        windows = words.windows(REPEAT_WINDOW)
        texts = block["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].cast(pa.int64()),
                "lang": block["lang"],
                "n_words": words.counts,
                "word_chars": [
                    len(text.translate(None, _WHITESPACE_OR_CONTINUATION_BYTES))
                    for text in texts
                ],
                "n_symbols": [
                    len(text.translate(None, _NOT_SYMBOLS)) for text in texts
                ],
                "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
                "n_repeat_words": _count_repeated_words(words, windows),
                "n_spoken": [
                    len(text.translate(None, _PUNCTUATION).split()) for text in texts
                ],
                "key": block["key"],
                "bands": _compute_minhash_bands(words),
            }
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, six counts (0 for null text) and a sketch for each row.

    The counts are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`,
    the non-blank lines that duplicate an earlier line; `n_repeat_words`, the words in three-word
    windows repeated within the text; and `n_spoken`, the words that are not punctuation-only. The
    sketch is `key`, a hash of the id and text, plus the MinHash `bands` if the text has any words.
    """
    count_fields = ", ".join(f"{name} long" for name in (*STATISTICS, "n_spoken"))
    schema = f"doc_id long, lang string, {count_fields}, key long, bands array<long>"
    return docs.select("doc_id", "lang", "text", _key()).mapInArrow(
        _compute_batch_statistics, schema
    )


def _copies(statistics: DataFrame) -> Lookup:
    """Build a lookup of keys that are near duplicates (`follows`) or occur in multiple `rows`.

    Each band is assigned to the minimum key that has it, using partial aggregation before the
    shuffle. This avoids pairwise comparisons, so duplicate clusters can be of any size.
    """
    bands = statistics.select("key", posexplode("bands"))
    min_keys = bands.groupBy(xxhash64("pos", "col")).agg(F.min("key").alias("key"))
    band_counts = min_keys.groupBy("key").agg(count("*").alias("won"))
    row_counts = (
        statistics.where("n_words > 0").groupBy("key").agg(count("*").alias("rows"))
    )
    is_dup = f"nvl(won, 0) <= {minhash.BANDS - NEAR_DUPLICATE_BANDS} AS follows"
    flagged = row_counts.join(hint_shuffle_hash(band_counts), "key", "left").selectExpr(
        "key", "rows", is_dup
    )
    with lean_settings(statistics.sparkSession):
        return Lookup.build(
            flagged.where("follows OR rows > 1"), ["key"], demand="rows"
        )


def _select_representatives(docs: DataFrame, duplicates: Lookup) -> DataFrame:
    keyed_docs = docs.select(_key(), "text")
    repeated_keys = duplicates.where("NOT follows")
    texts = duplicates.join(keyed_docs, "left_anti")
    if not repeated_keys.table.isEmpty():
        texts = texts.union(repeated_keys.join(keyed_docs, "left_semi").distinct())
    # The model scans these texts several times, so stage them to avoid repeating a shuffle join.
    return texts if duplicates.is_small else stage(texts)


def _perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    # Count each duplicate cluster once so that large clusters cannot skew a language's percentiles.
    representatives = scored.where("NOT base_failed AND follows IS NOT TRUE")
    representatives = representatives.select("lang", "key", "bits_per_word").distinct()
    # Rounding limits each language to a few thousand distinct values, regardless of corpus size.
    quartiles = percentile(F.round("bits_per_word", 2), [0.5, 0.75])
    median = quartiles[0]
    upper_quartile = quartiles[1]
    margin = greatest(
        rules.upper_spreads * (upper_quartile - median), lit(rules.upper_margin)
    )
    return representatives.groupBy("lang").agg(
        F.pow(2, rules.lower_share * median).alias("min_perplexity"),
        F.pow(2, median + margin).alias("max_perplexity"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each row's text statistics, `base_failed`, `kept`, perplexity and perplexity band.

    A text fails the base rules if it is too short or too repetitive. The remaining texts determine
    their language's band, and are kept if they fall within it, bounds inclusive. If no `model`
    trained on trusted text is given, one is fitted on a representative of each duplicate cluster in
    `docs`. Bits per word excludes punctuation-only words from the denominator, so that predictable
    separators, as in a navigation menu, cannot lower the score.

    A null `lang` is treated as a separate language, and a null text has no words. Rows with the
    same id share one perplexity. A row with a null id has none, so only the base rules apply. Texts
    are never truncated, and empty input returns no rows. Other columns are ignored.
    """
    statistics = stage(text_statistics(docs))
    duplicates = _copies(statistics)
    counts = stage(statistics.drop("bands"))
    release(statistics)
    if model is None:
        (total_words,) = counts.selectExpr("nvl(sum(n_words), 0)").first()
        texts = _select_representatives(docs, duplicates)
        model = LanguageModel.fit(texts, leave_one_out=True, words=total_words)
    bits = model.surprisal(docs)
    words = counts.groupBy("doc_id").agg(expr("greatest(sum(n_spoken), 1) AS words"))
    scores = stage(
        bits.join(words, "doc_id").selectExpr("doc_id", "bits / words AS bits_per_word")
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = counts.join(scores, "doc_id", "left").withColumns(
        {
            "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
            "perplexity": F.pow(2, "bits_per_word"),
        }
    )
    bands = Lookup.build(_perplexity_bands(duplicates.join(scored), rules), ["lang"])
    in_band = expr(
        "coalesce(perplexity BETWEEN min_perplexity AND max_perplexity, true)"
    )
    return bands.join(scored).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~col("base_failed") & in_band).alias("kept"),
        "lang",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )
