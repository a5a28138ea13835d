"""Matching through the token index gives the same results as checking every rule against every URL."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from termtrail.llm import queries, queries_sql, url_filter
from tests.llm.corpus import (
    assert_native_plan,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    to_sorted_tuples,
    write_table,
)

PAGES_SCHEMA = "page_id bigint, url string"
SITES = "verdict string, host string, path string"
PATTERNS = "verdict string, pattern string"
URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://www.example.com/EN/",
    "http://awww.example.com/en/",
    "http://myexample.com/en/",
    "http://example.com:80/en/",
    "http://user@example.com/en/",
    "http://ÉXAMPLE.net/es/\nx",
    "http://net/fr/",
    "http://a.net/frank/",
    "http://a.org/?next=http://example.com/en/",
    "http://a.org/x.net/es/",
    "http://a.net/es/" + "long/" * 50_000,
]


def test_query_applies_site_rules_to_edge_case_urls(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "pages",
        PAGES_SCHEMA,
        [*enumerate(URLS), (6, URLS[6]), (None, URLS[6])],
    )
    verdicts = queries.url_verdicts(spark, data_dir)
    assert verdicts.columns == ["page_id", "host", "path", "rule", "verdict", "pattern"]
    expected = [
        (*row[:4], row[4] or "allow", None)
        for row in to_sorted_tuples(run_sql(queries_sql.SITE_VERDICTS, data_dir))
    ]
    assert_same_rows(verdicts, expected)
    assert_native_plan(verdicts)
    assert "Exchange" not in get_executed_plan(verdicts)


def test_falls_back_to_patterns_when_no_site_rule_matches(spark, tables):
    verdicts = queries.url_verdicts(spark, tables("sf0.1"))
    site_verdicts = verdicts.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(site_verdicts, run_sql(queries_sql.SITE_VERDICTS, tables("sf0.1")))
    assert verdicts.where(
        "rule IS NULL AND (verdict = 'block') != (pattern IS NOT NULL)"
    ).isEmpty()


def matches_pattern(pattern, address):
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        {"*": ".*", "^": r"(?:[^\w.%-]|\Z)"}.get(char, re.escape(char)) for char in body
    )
    start, end = r"\A(?:[^/?#]*\.)?" * pattern.startswith(
        "||"
    ), r"\Z" * pattern.endswith("|")
    return re.search(start + regex + end, address, re.IGNORECASE | re.ASCII)


@pytest.mark.parametrize("inline_rules", [url_filter.MAX_INLINE_RULES, 0])
def test_random_patterns_match_brute_force(spark, inline_rules):
    rng = random.Random(3)
    parts = ["ad", "ads", "Bad", "x1", "img", ".", ".", "/", "/", "-", "?", "(", "\\"]
    addresses = [
        "s." + "".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(600)
    ]

    def make_random_rule():
        body = "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 5)))
        return rng.choice(["allow", "block", "block"]), rng.choice(
            ["", "||"]
        ) + body + rng.choice(["", "", "|"])

    rules = [make_random_rule() for _ in range(120)]

    def get_expected_verdict(address):
        matches = [
            (verdict == "allow", len(p), verdict, p)
            for verdict, p in rules
            if matches_pattern(p, address)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    pages = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{address}") for n, address in enumerate(addresses)],
    )
    verdicts = url_filter.apply_url_rules(
        pages,
        url_filter.compile_pattern_rules(make_dataframe(spark, PATTERNS, rules)),
        inline_rules,
    )
    expected = [
        (n, *get_expected_verdict(address)) for n, address in enumerate(addresses)
    ]
    assert len({row[2] for row in expected}) > 20
    assert_same_rows(verdicts.select("page_id", "verdict", "pattern"), expected)
    assert_native_plan(verdicts)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    rules = make_dataframe(
        spark,
        PATTERNS,
        [("block", "||common.rare.com/open"), ("block", "*part*"), ("block", None)],
    )
    addresses = make_dataframe(
        spark, "address string", [("common.com/",)] * 3 + [("rare.com/",)]
    )
    index = url_filter.index_rules(url_filter.compile_pattern_rules(rules), addresses)
    assert to_sorted_tuples(index.select("rule.name", "token")) == [
        ("*part*", ""),
        ("||common.rare.com/open", "rare"),
    ]


def test_block_rule_wins_ties_and_extra_columns_are_preserved(spark, at_either_size):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        ("allow", "a.org", "/ok"),
    ]
    pages = with_conflicting_columns(
        make_dataframe(
            spark, PAGES_SCHEMA, [(1, "x://a.org")] * 2 + [(2, "x://a.org/okay")]
        ),
        "best",
        "Host",
    )
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.compile_site_rules(make_dataframe(spark, SITES, rules))
    )
    assert to_sorted_tuples(verdicts.select("page_id", "verdict", "host", "best")) == [
        (1, "block", "a.org", "mine"),
        (1, "block", "a.org", "mine"),
        (2, "allow", "a.org", "mine"),
    ]


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    pages = make_dataframe(spark, PAGES_SCHEMA, [(1, "x://a.org/")])
    rules = make_dataframe(spark, SITES, [("block", "org", "/")])
    assert url_filter.apply_url_rules(
        pages.limit(0), url_filter.compile_site_rules(rules)
    ).isEmpty()
    assert (
        url_filter.apply_url_rules(pages, url_filter.compile_site_rules(rules.limit(0)))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(PySparkException, match="must allow or block"):
        url_filter.compile_site_rules(
            make_dataframe(spark, SITES, [("deny", "org", "/")])
        ).collect()
