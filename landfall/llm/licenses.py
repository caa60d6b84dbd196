"""License detection using an ordered list of signature rules.

Text is normalized to lowercase words, so punctuation, line breaks and comment markers are ignored.
A rule's regex only runs on texts that contain its keyword. A detection is suppressed by an
overlapping one of higher priority, or by one of equal priority that contains it. If two detections
have the same span and priority, the earlier rule takes precedence.

Uses only built-in DataFrame functions.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    expr,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    lower,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from landfall.llm.frames import document_key

# All non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Unicode quotes, dashes and spaces. They are word boundaries for matching, but not for word counts.
UNICODE_SEPARATORS = r"[\p{P}\p{Z}\x85\u200B\u2212\uFEFF&&[^ ]]"

# Placeholder that replaces each Unicode separator after ASCII separators are normalized.
_MARK = "\x01"
_RULE_TYPE = "struct<label string, priority int, confidence double>"


@dataclass(frozen=True)
class Rule:
    """A regex over lowercase, single-spaced words, with its label, priority and confidence.

    A rule without a label matches false positives. It reports no license and suppresses overlapping
    detections. A `strict` rule treats Unicode separators as part of a word.
    """

    label: str | None
    pattern: str
    priority: int
    confidence: float
    strict: bool = False

    @property
    def regex(self) -> str:
        """The pattern anchored at word boundaries. Matches include the leading separator."""
        # Not wrapped in a group, so the regex engine can skip ahead to a literal prefix.
        if self.strict:
            return f" {self.pattern}(?![^ ])"

        def expand_separators(match: re.Match) -> str:
            return (
                f"(?:[ {_MARK}]++)"
                if match[0] == " "
                else match[0].replace(" ", f" {_MARK}")
            )

        pattern = re.sub(r"\[[^]]*\]| ", expand_separators, self.pattern)
        return f"[ {_MARK}]{pattern}(?![^ {_MARK}])"

    @property
    def keyword(self) -> str:
        """The longest literal word in the pattern that every match must contain."""
        simplified = self.pattern
        # Drop optional groups of whole words, which do not affect the adjacent word.
        simplified = re.sub(r"(?:^|(?<= ))(?:\(\?:[^()|]* \)\?)+", "", simplified)
        simplified = re.sub(r"(?:\(\?: [^()|?][^()|]*\)\?)+(?= |$)", "", simplified)
        while (
            masked := re.sub(r"\\.|\[[^]]*\]|\([^()]*\)| [?*{]", "#", simplified)
        ) != simplified:
            simplified = masked
        words = [
            word for word in simplified.split(" ") if word and re.escape(word) == word
        ]
        if "|" in simplified or not words:
            raise ValueError(f"no word is common to all matches of {self.pattern!r}")
        return max(words, key=len)


def _literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _count_words(normalized_text: Column) -> Column:
    """Count words by counting spaces, since every word in normalized text is preceded by one."""
    return octet_length(normalized_text) - octet_length(
        replace(normalized_text, lit(" "))
    )


def _find_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, with its `span` and `gap` from the rule's previous match in words.

    `begun` is 1 if the match follows a Unicode separator, so it starts within the preceding word.
    A document with no matches yields one row with null match fields. The text is dropped here.
    """
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append({"rule": rule_index, "regex": rule.regex})
    keyword_map = _literal(
        rules_by_keyword, "map<string, array<struct<rule int, regex string>>>"
    )

    text = concat(lit(" "), coalesce("text", lit("")))
    lowercase_text = lower(rtrim(regexp_replace(text, SEPARATORS, " ")))
    normalized_text = regexp_replace(lowercase_text, UNICODE_SEPARATORS, _MARK)
    normalized_docs = docs.select(
        document_key().alias("doc"), normalized_text.alias("spaced")
    )
    words = split(replace("spaced", lit(_MARK), lit(" ")), " ")
    keywords = array_intersect(words, map_keys(keyword_map))
    candidate_rules = flatten(transform(keywords, lambda keyword: keyword_map[keyword]))

    def measure_match(gap: Column, match: Column) -> Column:
        starts_mid_word = match.startswith(_MARK).cast("int").alias("begun")
        return struct(
            _count_words(gap).alias("gap"),
            _count_words(match).alias("span"),
            starts_mid_word,
        )

    def extract_rule_matches(rule: Column) -> Column:
        matches = regexp_extract_all("spaced", rule["regex"], 0)
        sizes = zip_with(split("spaced", rule["regex"]), matches, measure_match)
        return transform(
            F.filter(sizes, lambda size: size["span"].isNotNull()),
            lambda size, index: size.withField("rule", rule["rule"]).withField(
                "turn", index
            ),
        )

    matching_rules = F.filter(
        candidate_rules, lambda rule: regexp_like("spaced", rule["regex"])
    )
    scanned_docs = normalized_docs.select(
        "doc",
        _count_words(col("spaced")).cast("long").alias("n_words"),
        flatten(transform(matching_rules, extract_rule_matches)).alias("matches"),
    )
    return scanned_docs.select("doc", "n_words", inline_outer("matches"))


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed detections using a forward and a backward window over each document."""
    start = col("start")
    stop = col("stop")
    priority = col("priority")
    doc_window = Window.partitionBy("doc").rowsBetween(Window.unboundedPreceding, -1)
    forward_window = doc_window.orderBy(start, stop.desc(), "rule")
    backward_window = doc_window.orderBy(start.desc(), stop, desc("rule"))
    suppressed = lit(False)
    for level in sorted(priorities):
        is_contained = F.max(when(priority == level, stop)).over(forward_window) >= stop
        overlaps_left = F.max(when(priority > level, stop)).over(forward_window) > start
        overlaps_right = (
            F.min(when(priority > level, start)).over(backward_window) < stop
        )
        suppressed |= (priority == level) & (
            is_contained | overlaps_left | overlaps_right
        )
    return coalesce(suppressed, lit(False))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, `n_words`, all `detections`, unsuppressed `labels` and `score` per document.

    Each detection has zero-based `start` and `stop` word offsets, its `rule` index in `rules`, its
    `label` and `confidence`, and a `suppressed` flag. The score is the highest confidence among the
    unsuppressed labels, or 0 if there are none. Only detections are shuffled, never the text.

    Null text is treated as empty, null ids are preserved, and text is never truncated. The output
    has exactly one row per input row, including duplicates. Other columns are ignored.
    """
    rule_metadata = [
        {"label": r.label, "priority": r.priority, "confidence": r.confidence}
        for r in rules
    ]
    raw_matches = _find_matches(docs, rules)
    matches = (
        raw_matches.groupBy(*raw_matches.columns)
        .agg(count("*").alias("rows"))
        .repartition("doc")
    )
    stop = expr("sum(gap + span)").over(
        Window.partitionBy("doc", "rule").orderBy("turn")
    )
    matches_with_offsets = matches.select(
        "doc",
        "n_words",
        "rows",
        "rule",
        (stop - col("span") - col("begun")).alias("start"),
        stop.alias("stop"),
        get(_literal(rule_metadata, f"array<{_RULE_TYPE}>"), "rule").alias("facts"),
    )
    flagged_matches = matches_with_offsets.select("*", "facts.*").withColumn(
        "suppressed", _is_suppressed({rule.priority for rule in rules})
    )
    fields = struct("start", "stop", "rule", "label", "confidence", "suppressed")
    detection = when(col("rule").isNotNull(), fields)
    is_reported = col("label").isNotNull() & ~col("suppressed")
    summary = flagged_matches.groupBy("doc", "n_words", "rows").agg(
        sort_array(collect_list(detection)).alias("detections"),
        sort_array(collect_set(when(is_reported, col("label")))).alias("labels"),
        F.max(when(is_reported, col("confidence")).otherwise(0.0)).alias("score"),
    )
    exploded_summary = summary.withColumn("row", expr("explode(sequence(1, rows))"))
    return exploded_summary.select(
        "doc.doc_id", "n_words", "detections", "labels", "score"
    )
