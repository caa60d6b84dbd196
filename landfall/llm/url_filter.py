"""Match URLs against any number of allow and block rules with one equi-join.

A rule specifies a host and a path prefix. Each URL is expanded into the expressions that a rule
could equal: a host suffix followed by a path prefix. Expressions are joined to rules on the first
four bytes of their SHA-256 digests, and each match is then verified on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from landfall.operators.lookup import Lookup

RULE_SCHEMA = "host string, path string, verdict string"
PREFIX_BYTES = 4

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _extract_url_part(url: str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def url_host(url: str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if none."""
    return _extract_url_part(url, 2)


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _digest_prefix(digest: str, prefix_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, prefix_bytes)), 16, 10).cast("long")


def _build_rule_lookup(rules: DataFrame, prefix_bytes: int) -> Lookup:
    # A path without a leading slash could make the rule's expression collide with another host's.
    valid_rules = rules.where(
        "verdict IS NOT NULL AND host NOT LIKE '%/%' AND left(path, 1) IN ('', '/')"
    )
    expression = concat(_lower_ascii("host"), "path")
    # Fields are ordered by precedence; "block" sorts after "allow".
    decision = struct(
        F.length(expression).alias("length"),
        size(split("host", r"\.")).alias("labels"),
        "verdict",
        expression.alias("rule"),
        F.length("path").alias("path_length"),
    )
    deduplicated = valid_rules.groupBy(_digest(expression).alias("rule_digest")).agg(
        F.max(decision).alias("decision")
    )
    return Lookup.build(
        deduplicated.withColumn("prefix", _digest_prefix("rule_digest", prefix_bytes)),
        ["prefix"],
    )


def _explode_url_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a row per page and expression, using only label counts and path lengths in `rules`."""
    rule_sizes = rules.agg(
        collect_set("decision.labels"), collect_set("decision.path_length")
    )
    label_counts, path_lengths = (
        lit(sizes).cast("array<int>") for sizes in rule_sizes.first()
    )
    parsed = pages.select(
        "page",
        split(url_host("page.url"), r"\.").alias("labels"),
        url_path("page.url").alias("path"),
    )
    host_suffixes = transform(
        F.filter(label_counts, lambda count: count <= size("labels")),
        lambda count: array_join(F.slice("labels", -count, count), "."),
    )
    path_prefixes = transform(
        F.filter(path_lengths, lambda length: length <= F.length("path")),
        lambda length: left("path", length),
    )
    by_host = parsed.select("page", "path", explode(host_suffixes).alias("suffix"))
    by_path = by_host.select("page", "suffix", explode(path_prefixes).alias("start"))
    return by_path.select("page", _digest(concat("suffix", "start")).alias("digest"))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule` and the `verdict` for each row's `url`.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if the URL's path
    starts with the rule's path. The longest rule takes precedence, then the one with more host
    labels, then "block". An unmatched URL gets a null rule and the `default` verdict.

    The rules are broadcast only if their measured size is small. Otherwise a shuffle join is used,
    with the prefixes of hot hosts split out and matched map-side to avoid skew.

    A URL that is null or has no `://` has an empty host and path. Null ids and duplicate rows are
    passed through. URLs may be of any length, and empty input returns no rows. Other columns are
    ignored, as are invalid rules: those with a null field, a slash in the host, or a non-empty
    path without a leading slash.
    """
    lookup = _build_rule_lookup(rules, prefix_bytes)
    keyed_pages = pages.select(struct("page_id", "url").alias("page"))
    expressions = _explode_url_expressions(keyed_pages, lookup.table).withColumn(
        "prefix", _digest_prefix("digest", prefix_bytes)
    )
    # Verify the full digest inside the aggregate, since Spark would fold a filter into the join key.
    verified_decision = when(col("digest") == col("rule_digest"), col("decision"))
    decisions = (
        lookup.join(expressions, "inner")
        .groupBy("page")
        .agg(F.max(verified_decision).alias("decision"))
    )
    return keyed_pages.join(decisions, "page", "left").select(
        "page.page_id",
        url_host("page.url").alias("host"),
        url_path("page.url").alias("path"),
        "decision.rule",
        coalesce("decision.verdict", lit(default)).alias("verdict"),
    )
