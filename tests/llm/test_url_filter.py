import itertools

import pytest

from landfall.llm import jobs, jobs_sql
from landfall.llm.url_filter import RULE_SCHEMA, apply_url_rules
from landfall.sources.tables import create_local_dataframe
from tests.llm.corpora import run_corpus_sql, with_clashing_columns
from tests.support import collect_sorted_tuples

# These URLs are synthetic test data.
CASES = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?x=/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://ethernet/": ("ethernet", "/", None, "allow"),
    "://É.example.com/de/\n://b": (
        "É.example.com",
        "/de/\n://b",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    f"x://{'a.' * 5000}org/fr/": (f"{'a.' * 5000}org", "/fr/", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, pages, rules, **options) -> list[tuple]:
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, pages, "page_id long, url string")
    )
    return collect_sorted_tuples(
        apply_url_rules(
            pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
        )
    )


def test_handles_edge_case_urls_and_rows(spark):
    pages = [(None, "http://net/"), (0, next(iter(CASES))), *enumerate(CASES)]
    assert run_url_filter(spark, pages, jobs.URL_RULES) == [
        (page_id, *CASES[url]) for page_id, url in pages
    ]


@pytest.mark.usefixtures("either_plan")
def test_applies_longest_matching_rule_despite_prefix_collisions(spark):
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/y/"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [(*pair, "allow") for pair in host_paths[2::3]] + [
        (*pair, "block") for pair in host_paths[2::4]
    ]

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), h.count("."), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("unknown", None))
        return host, path, rule, verdict

    pages = [
        (page_id, f"https://{host}{path}")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    actual = run_url_filter(
        spark, pages, [*rules, (None, "/", "block")], default="unknown", prefix_bytes=1
    )
    assert actual == [
        (page_id, *get_expected_match(*pair)) for page_id, pair in enumerate(host_paths)
    ]


def test_handles_empty_rules_or_pages(spark):
    assert run_url_filter(spark, [(1, "http://a/")], []) == [
        (1, "a", "/", None, "allow")
    ]
    assert run_url_filter(spark, [], jobs.URL_RULES) == []


def test_sample_matches_reference_sql(spark, sample):
    expected = run_corpus_sql(jobs_sql.PAGE_URL_VERDICTS, sample, "pages")
    assert collect_sorted_tuples(
        jobs.page_url_verdicts(spark, sample)
    ) == collect_sorted_tuples(spark.createDataFrame(expected))
