"""Tests for rule-based URL filtering. All hosts and rules are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from ludomart.llm.url_filter import UrlFilter
from tests.builders import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpus import get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
LOOKUP_STRATEGIES = {
    "mapped": {},
    "sharded": {"shard_bytes": 1000},
    "colliding": {"digest": lambda rule: F.xxhash64(rule) % 3},
    "joined": {"max_index_bytes": 0},
}


def brute_force_match(
    host: str, path: str, rules: list[tuple[str, str, str]]
) -> tuple[str | None, str]:
    matching_rules = [
        (len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return rule, verdict


@pytest.mark.parametrize("way", LOOKUP_STRATEGIES)
def test_longest_matching_rule_takes_precedence(spark, way):
    rng = random.Random(2)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "ü"], k=rng.randint(1, max_length))
        )
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/é", k=rng.randint(0, max_length)))]
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    rules = [rule for rule in rules if len(rule[0] + rule[1]) > 2]
    url_parts = [generate_host_and_path(4) for _ in range(1000)]
    pages = make_df(
        spark,
        "url string",
        [(f"http://{host}{path}?q=/x",) for host, path in url_parts],
    )
    result_df = UrlFilter.build(
        make_df(spark, RULES_SCHEMA, rules), **LOOKUP_STRATEGIES[way]
    ).judge(pages)
    expected = [
        (host, path, *brute_force_match(host, path, rules)) for host, path in url_parts
    ]
    assert collect_rows(result_df, "host", "path", "rule", "verdict") == sort_rows(
        expected
    )


@pytest.mark.parametrize("way", ["mapped", "joined"])
def test_handles_edge_case_urls_invalid_rules_and_column_conflicts(spark, way):
    rules = [
        ("Bad.example", None, "block"),
        ("bad.example", "", "allow"),
        ("org", "/", "allow"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "x", "block"),
        ("org", "/a", None),
    ]
    long_path = "/" + "a" * 500_000
    expected = {
        None: ("", "", None, "review"),
        "": ("", "", None, "review"),
        "bad.example/a": ("", "", None, "review"),
        "HTTP://WWW.BAD.example#/x": ("www.bad.example", "", "bad.example", "block"),
        "http://notbad.example/": ("notbad.example", "/", None, "review"),
        "http://É.org": ("É.org", "", None, "review"),
        "http://x.org/A?u=http://bad.example": ("x.org", "/A", "org/", "allow"),
        f"http://org{long_path}": ("org", long_path, "org/", "allow"),
    }
    pages = make_df(
        spark,
        "url string, rule int, fits int, page int",
        [(url, 1, 2, 3) for url in [*expected] * 2],
    )
    result_df = UrlFilter.build(
        make_df(spark, RULES_SCHEMA, rules), **LOOKUP_STRATEGIES[way]
    ).judge(pages, default="review")
    rows = collect_rows(
        result_df, "url", "host", "path", "rule", "verdict", "fits", "page"
    )
    assert rows == sort_rows(
        [(url, *result, 2, 3) for url, result in expected.items()] * 2
    )


def test_empty_rule_set_allows_all_urls_and_filter_avoids_shuffle(spark):
    pages = make_df(spark, "url string", [("http://a.example/",)])
    assert collect_rows(
        UrlFilter.build(make_df(spark, RULES_SCHEMA, [])).judge(pages),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    url_filter = UrlFilter.build(
        make_df(spark, RULES_SCHEMA, [("example", "/", "block")])
    )
    assert "Exchange" not in get_physical_plan(url_filter.judge(pages))
    assert url_filter.judge(pages.limit(0)).isEmpty()
