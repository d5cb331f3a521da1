"""All hosts and rules in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from millrace.llm.bloom_cascade import BloomCascade
from millrace.llm.queries import URL_RULES, url_verdicts
from millrace.llm.url_filter import classify_urls
from tests.llm import plain
from tests.llm.corpus import create_df, get_executed_plan
from tests.topics import collect_sorted_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def get_size_bytes(cascade: BloomCascade) -> int:
    return 8 * sum(
        len(bloom_filter.words) for level in cascade.levels for bloom_filter in level
    )


def test_cascade_membership_is_exact_and_max_bytes_is_enforced(spark):
    universe_df = spark.range(200_000).select(col("id").alias("key"))
    is_member = col("key") % 50 == 0
    cascade = BloomCascade.build(universe_df.where(is_member), universe_df)
    assert len(cascade.levels) >= 3 and get_size_bytes(cascade) < 5 * 4_000
    assert universe_df.where(cascade.contains(col("key")) != is_member).count() == 0
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(universe_df.where(is_member), universe_df, max_bytes=1_000)


def test_cascade_stays_small_for_large_key_universe(spark):
    universe_df = spark.range(20_000_000).select(col("id").alias("key"))
    is_member = col("key") < 100
    cascade = BloomCascade.build(universe_df.where(is_member), universe_df)
    assert len(cascade.levels[0]) > 1 and get_size_bytes(cascade) < 10 * 100
    assert universe_df.where(cascade.contains(col("key")) != is_member).count() == 0


@pytest.mark.parametrize("pass_rules", [1_000, 60])
def test_longest_matching_rule_takes_precedence(spark, pass_rules):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ba", "net", "example"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(rng.choices(["/en", "/", "/e", "/é"], k=rng.randint(0, 3)))

    rules = [
        *URL_RULES,
        *URL_RULES,
        *(
            (generate_host(), generate_path(), rng.choice(["allow", "block"]))
            for _ in range(150)
        ),
    ]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?a=/en/', '#/'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://Example.NET/EN/",
        "x://É.net",
        "a://u@b.net:80/?c://d/",
    ]
    urls += ["http://" + "a." * 100_000 + "net/" + "b" * 100_000, "a://b.net/\n/c"]
    invalid_rules = [
        (None, "/", "block"),
        ("", None, "block"),
        ("net", "/", None),
        ("net", "/EN", "maybe"),
    ]
    pages_df = create_df(spark, list(enumerate(urls)), PAGES)
    result_df = classify_urls(
        pages_df, create_df(spark, rules + invalid_rules, RULES), pass_rules=pass_rules
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *plain.url_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_supports_many_host_depths_and_path_lengths(spark):
    rules = [
        ("a." * depth + "org", "/" + "p" * length, "block")
        for depth in range(1, 66)
        for length in range(65)
    ]
    urls = [
        "http://b.a.a.org/ppq",
        "http://" + "a." * 70 + "org/" + "p" * 70,
        "http://b.org/p",
        "http://a.org",
    ]
    result_df = classify_urls(
        create_df(spark, list(enumerate(urls)), PAGES), create_df(spark, rules, RULES)
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *plain.url_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_classification_plan_has_no_joins_shuffles_or_python_udfs(spark, sample_corpus):
    plan = get_executed_plan(url_verdicts(spark, sample_corpus))
    assert not re.search("Join|Exchange|Python|Arrow|html|from_json", plan)


def test_empty_tables(spark):
    pages_df = create_df(spark, [(1, "http://a.net/")], PAGES)
    assert collect_sorted_rows(
        classify_urls(pages_df, create_df(spark, [], RULES), default="block")
    ) == [(1, "a.net", "/", None, "block")]
    assert (
        classify_urls(
            create_df(spark, [], PAGES), create_df(spark, URL_RULES, RULES)
        ).count()
        == 0
    )
