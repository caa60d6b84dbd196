import random
import re
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.llm import jobs
from landfall.llm.license_rules import BASE_PHRASES, RULES
from landfall.llm.licenses import Rule, scan_licenses
from landfall.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    documents,
    load_sample_texts,
)
from tests.support import physical_plan, collect_sorted_tuples

# These license statements are synthetic test data and do not grant any license.
STATEMENTS = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "the GNU Lesser General\n * Public License, version 2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
    "see https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "Released under the “MIT License”.": ["mit"],
    "«CC BY-NC-SA»": ["cc-by-nc-sa"],
    "CC\u00a0BY–NC–ND 4.0": ["cc-by-nc-nd"],
    "Tous droits réservés…": ["reserved"],
    "„All rights reserved“": ["reserved"],
    "It is not licensed under the MIT License.": [],
    "Kaffee mit Milch, submit license": [],
}


def reference_findings(text: str | None) -> tuple:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    matches = [
        (start, label)
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_range, ",".join(labels)


def test_most_specific_rule_determines_license(spark):
    scanned_df = scan_licenses(documents(spark, STATEMENTS), RULES)
    assert not re.search("Python|Pandas|InArrow", physical_plan(scanned_df))
    actual = collect_sorted_tuples(scanned_df.select("doc_id", "labels", "score"))
    assert [labels for _, labels, _ in actual] == list(STATEMENTS.values())
    assert all(
        (0 < score <= 1) if labels else score == 0 for _, labels, score in actual
    )


def test_suppression_matches_pairwise_comparison(spark):
    patterns = ["a b", "a b", "b c", "a b c", "c", "c c a", "b [ac](?: [ac])*", "a"]
    rules = [
        Rule(f"r{n}", pattern, (n // 2) % 3, 1.0) for n, pattern in enumerate(patterns)
    ]
    texts = [
        " ".join(TextGenerator(seed).random.choices("abcd", k=40)) for seed in range(30)
    ]

    def is_suppressed(
        start: int, stop: int, rule_index: int, all_spans: list[tuple]
    ) -> bool:
        return any(
            (rules[r].priority > rules[rule_index].priority and s < stop and start < e)
            or (rules[r].priority == rules[rule_index].priority and e >= stop)
            and (s, -e, r) < (start, -stop, rule_index)
            for s, e, r in all_spans
        )

    for row in scan_licenses(documents(spark, texts), rules).collect():
        spans = sorted(
            (match.start() // 2, match.end() // 2 + 1, rule_index)
            for rule_index, pattern in enumerate(patterns)
            for match in re.finditer(pattern, texts[row.doc_id])
        )
        actual = [(d.start, d.stop, d.rule, d.suppressed) for d in row.detections]
        assert actual == [(*span, is_suppressed(*span, spans)) for span in spans]


@settings(max_examples=1500, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sampled_from(RULES), st.data())
def test_keyword_prefilter_has_no_false_negatives(rule, data):
    matching_text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert rule.keyword in matching_text.split(" ")


def ungated_detections(text: str) -> list[tuple[int, int, int]]:
    """Match every rule without the keyword prefilter, returning spans as word offsets."""
    strict_tokens = list(
        enumerate(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
    )
    separator_map = {ord(c): " " for c in text if unicodedata.category(c)[0] in "PZ"}
    split_tokens = [
        (offset, part)
        for offset, word in strict_tokens
        for part in word.translate(separator_map).split()
    ]
    detections = []
    for rule_index, rule in enumerate(RULES):
        offsets, words = zip(*(strict_tokens if rule.strict else split_tokens))
        line = "".join(f" {word}" for word in words)
        for match in re.finditer(f" (?:{rule.pattern})(?![^ ])", line):
            start, stop = (line.count(" ", 0, boundary) for boundary in match.span())
            detections.append((offsets[start], offsets[stop - 1] + 1, rule_index))
    return sorted(detections)


def generate_pattern_example(pattern: str, rng: random.Random) -> str:
    """Expand a regex into example text, innermost groups first. A match is not guaranteed."""
    for old, new in {r"\d": "2", "[^ ]+": "word", "{1,3}": ""}.items():
        pattern = pattern.replace(old, new)
    pattern = re.sub(
        r"\[([^]]*)\]|\(\?![^)]*\)", lambda m: rng.choice(m[1] or [""]), pattern
    )
    while group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        alternative = rng.choice(group[1].split("|") + [""] * len(group[2]))
        pattern = pattern[: group.start()] + alternative + pattern[group.end() :]
    return pattern.replace("?", "")


def test_detections_match_full_scan_without_prefilter(spark):
    rng = random.Random(1)
    separators = [*" " * 9, "-", ",\n", "–", " “", "” ", "\u00a0", " … "]
    texts = []
    for rule in RULES:
        example_text = " ".join(
            generate_pattern_example(r.pattern, rng)
            for r in (rule, *rng.sample(RULES, 2), rule)
        )
        texts.append(
            "".join(
                rng.choice(separators) + word.title() for word in example_text.split()
            )
        )
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, texts), RULES).select("doc_id", "detections")
    )
    assert [[d[:3] for d in row[1]] for row in actual] == list(
        map(ungated_detections, texts)
    )
    assert len({d.rule for _, detections in actual for d in detections}) > 0.98 * len(
        RULES
    )


def test_rule_requires_keyword():
    with pytest.raises(ValueError, match="no word"):
        assert Rule("x", "mit|gpl", 1, 1.0).keyword


def test_base_phrases_are_counted_at_any_position(spark, sample, tmp_path):
    phrase_edge_cases = [
        "cc cc_by by, CC\nBY",
        "écc by cc byé accby",
        "[all] rights... reserved " * 20_000,
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *STATEMENTS,
                *phrase_edge_cases,
                *load_sample_texts(sample).values(),
            ]
        )
    )
    rows.insert(0, (None, "cc by"))
    create_documents_df(spark, rows + rows[:20]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    actual = collect_sorted_tuples(jobs.document_licenses(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [
        (doc_id, *reference_findings(text))
        for index, (doc_id, text) in enumerate(rows)
        for _ in range(2 if index < 20 else 1)
    ]
    for *_, base_labels, labels, _ in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))


def test_empty_corpus_has_no_findings(spark):
    assert scan_licenses(documents(spark, []), RULES).isEmpty()
