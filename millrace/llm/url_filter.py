"""Allow or block pages using host and path rules.

Each URL expands to a few candidate keys: every host suffix that may have rules, combined with every
path prefix of a length used by the rules. A Bloom cascade built over all keys in the corpus gives an
exact test of which candidates are rules. Classification is then a projection of built-in expressions.
Pages are never joined or shuffled, so a heavily skewed host adds no cost.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from millrace.llm.bloom_cascade import BloomCascade, BloomFilter, array_literal
from millrace.session import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HOSTS_PER_WORD = 4
# Enough for a cascade whose key universe is 10**20 times as large as its rule set.
_BYTES_PER_RULE = 32


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    pass_rules: int = 1_000_000,
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, the best matching `rule` and the `verdict`.

    The host follows the first `://`, with ASCII letters lower-cased. A URL that is null or has no `://`
    has an empty host and path. A rule matches its host and all subdomains when its path is a prefix of
    the URL's. The longest rule takes precedence, with ties broken by longer host, then block over allow.
    If no rule matches, `rule` is null and the verdict is `default`.

    Args:
        pages: Pages to classify. Must not change before the result is computed, as lookups are exact only for their keys.
        rules: `host`, `path` (null, empty or starting with a slash) and `verdict` (allow or block).
            Rows with no host or any other verdict are ignored. Duplicates count once.
        pass_rules: Approximate number of rules per cascade, which bounds the query plan size. Larger
            rule sets are applied in several passes over the URLs, with the same result.
    """
    rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))

    n_passes = max(1, math.ceil(rules.count() / pass_rules))
    urls = urls.withColumn("winner", lit(None))
    for pass_index in range(n_passes):
        urls = materialize(urls) if pass_index else urls
        rule_batch = rules.where(
            pmod(xxhash64("host", "path"), lit(n_passes)) == pass_index
        )
        urls = urls.withColumn(
            "winner", greatest("winner", _best_matching_rule(urls, rule_batch))
        )
    return urls.select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _best_matching_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the highest-precedence matching rule for each row of `urls`, or null if none matches."""
    n_rules, n_hosts = rules.agg(count("*"), approx_count_distinct("host")).first()
    candidates = _candidate_rules(rules, n_hosts)
    rule_keys = rules.select(_key(col("verdict"), concat("host", "path")).alias("key"))
    universe = urls.select(inline(candidates)).select(
        _key(col("verdict"), col("rule")).alias("key")
    )
    cascade = BloomCascade.build(
        rule_keys, universe, _BYTES_PER_RULE * max(n_rules, 1024)
    )
    return array_max(
        F.filter(
            candidates,
            lambda rule: cascade.contains(_key(rule["verdict"], rule["rule"])),
        )
    )


def _candidate_rules(rules: DataFrame, n_hosts: int) -> Column:
    """Return the candidate rules for a row's `host` and `path`, as structs that compare by precedence.

    A Bloom filter on the rules' hosts runs first, so most URLs cost one probe per host label, however varied the paths.
    """
    # The cascade's seeds count up from 0, so seed -1 keeps this filter's false positives independent of it.
    host_filter = BloomFilter.of(
        rules.select(col("host").alias("key")),
        seed=-1,
        size=n_hosts // _HOSTS_PER_WORD + 1,
    )
    by_depth = rules.groupBy(_host_depth("host").alias("depth")).agg(
        collect_set(F.length("path")).alias("lengths")
    )
    depth_groups = array_literal(
        [row.asDict() for row in by_depth.collect()],
        "array<struct<depth: int, lengths: array<int>>>",
    )

    def host_suffix(group: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -group["depth"])

    def candidates_for_depth(group: Column) -> Column:
        def candidates_for_length(length: Column) -> Column:
            rule = concat(host_suffix(group), left("path", length)).alias("rule")
            rank = (
                F.length(rule).alias("length"),
                F.length(host_suffix(group)).alias("host_length"),
            )
            return array(
                *(
                    struct(*rank, lit(verdict).alias("verdict"), rule)
                    for verdict in (ALLOW, BLOCK)
                )
            )

        lengths = F.filter(group["lengths"], lambda length: length <= F.length("path"))
        return flatten(transform(lengths, candidates_for_length))

    return flatten(
        transform(
            F.filter(
                depth_groups, lambda group: host_filter.passes(host_suffix(group))
            ),
            candidates_for_depth,
        )
    )


def _host_depth(host: str) -> Column:
    return size(split(host, r"\."))


def _key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
