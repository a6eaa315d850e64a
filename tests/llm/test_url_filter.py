"""Test URL filtering with allow/block lists and mined rules. All URLs and labels are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, product

import pytest

from fleetlake.llm import queries
from fleetlake.llm.url_filter import (
    ListedPrefix,
    PruningConfig,
    classify_urls,
    mine_url_rules,
)
from fleetlake.llm.urls import url_tokens
from tests.llm.corpus import (
    collect_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame

LABELLED_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"
PRUNING = PruningConfig(min_support=0.03, min_confidence=0.85)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return URLs labelled blocked when both "free" and "casino" occur, with 1 in 30 labels flipped."""
    rng, rows = random.Random(0), []
    for i in range(600):
        host = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["casino", "maps", "jobs"])
        should_block = (host, topic) == ("free", "casino")
        rows.append((f"http://{host}.test/{topic}/{i}", should_block != (i % 30 == 0)))
    return frame(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def rules(spark, labelled):
    invalid_df = frame(
        spark, LABELLED_SCHEMA, [(None, True), ("http://news.test/maps/", None)] * 100
    )
    return mine_url_rules(
        with_conflicting_columns(labelled.union(labelled).union(invalid_df)), PRUNING
    )


def assert_equal_to_brute_force(labelled, rules):
    counts = Counter()
    for tokens, blocked in labelled.select(url_tokens(), "blocked").collect():
        for size in range(1, len(tokens) + 1):
            counts.update(
                (frozenset(itemset), blocked) for itemset in combinations(tokens, size)
            )
    strong_rules = {
        (itemset, blocked): confidence
        for (itemset, blocked), support in counts.items()
        if (confidence := support / (support + counts[itemset, not blocked])) >= 0.85
        and support >= 18
    }
    expected = {
        (itemset, blocked, counts[itemset, blocked], confidence)
        for (itemset, blocked), confidence in strong_rules.items()
        if not any(
            s < itemset and b == blocked and c >= confidence
            for (s, b), c in strong_rules.items()
        )
    }
    assert expected == {
        (
            frozenset(rule.combination),
            rule.verdict == "block",
            rule.support,
            rule.confidence,
        )
        for rule in rules.collect()
    }


def test_rules_match_brute_force(labelled, rules):
    assert_equal_to_brute_force(labelled, rules)


@pytest.mark.parametrize("basket_tokens", [0, 5])
def test_rules_are_independent_of_basket_size_threshold(spark, basket_tokens):
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [word for word in "abcdefg" if rng.random() < 0.5]
        should_block = {*"adg"} <= {*words} or {*"bc"} <= {*words}
        rows.append(
            (f"x://one.test/{'/'.join(words)}/{i}", should_block != (i % 40 == 0))
        )
    labelled = frame(spark, LABELLED_SCHEMA, rows)
    rules = mine_url_rules(labelled, replace(PRUNING, basket_tokens=basket_tokens))
    assert_equal_to_brute_force(labelled, rules)
    assert ["path:a", "path:d", "path:g"] in [
        rule.combination for rule in rules.collect()
    ]


def test_mines_rule_from_distant_tokens_in_long_url(spark):
    filler_path = generate_random_text(random.Random(3), 40).replace(" ", "/")
    rows = [
        (f"x://{host}/{filler_path}/{topic}/{i}", (host, topic) == ("free", "casino"))
        for host, topic, i in product(["free", "news"], ["casino", "maps"], range(10))
    ]
    block_rules = mine_url_rules(frame(spark, LABELLED_SCHEMA, rows)).where(
        "verdict = 'block'"
    )
    assert [rule.combination for rule in block_rules.collect()] == [
        ["host:free", "path:casino"]
    ]


def test_supports_thousands_of_listed_prefixes(spark, rules):
    prefixes = [ListedPrefix("block", f"site{i}.test") for i in range(5000)]
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "x://www.site4321.test/a"), (2, "x://site5000.test/a")],
    )
    assert count_row_occurrences(classify_urls(pages, rules, prefixes), "rule") == {
        "site4321.test/": 1,
        None: 1,
    }


def test_blocks_unseen_urls_only_when_all_rule_tokens_match(spark, rules):
    urls = [
        "https://FREE-stuff.org/a/Casino2",
        "http://free.org/maps",
        "http://x.org/casino",
    ]
    rows_by_id = collect_by_id(
        classify_urls(frame(spark, PAGES_SCHEMA, list(enumerate(urls))), rules),
        "page_id",
    )
    assert [rows_by_id[n]["verdict"] for n in range(3)] == ["block", "allow", "allow"]
    assert rows_by_id[0]["mined_rule"] == "host:free path:casino"


def test_longest_listed_prefix_takes_precedence(spark, rules):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.Example.net/en/1?a#b": (
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "x://example.net/EN/\n": ("example.net", "/EN/\n", "net/", "block"),
        "x://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "x://free.org/fr/casino": ("free.org", "/fr/casino", "org/fr/", "allow"),
    }
    pages = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(None, url) for url in cases] * 2)
    )
    classified_pages = classify_urls(pages, rules, queries.LISTED_PREFIXES)
    assert count_row_occurrences(
        classified_pages, "host", "path", "rule", "verdict"
    ) == Counter([*cases.values()] * 2)
    assert classify_urls(pages.limit(0), rules).count() == 0


def test_long_urls_are_mined_and_matched_without_truncation(spark):
    path = generate_random_text(random.Random(1), 60).replace(" ", "/")
    rows = [
        (f"x://a/{path}/{'bad' if n % 2 else 'good'}/{n}", n % 2 == 1)
        for n in range(40)
    ]
    mined_rules = mine_url_rules(frame(spark, LABELLED_SCHEMA, rows))
    pages = frame(spark, PAGES_SCHEMA, [(1, f"x://b/{path * 300}/bad")])
    assert count_row_occurrences(
        classify_urls(pages, mined_rules), "verdict", "mined_rule"
    ) == {("block", "path:bad"): 1}


def test_empty_input_produces_no_rules(spark):
    assert mine_url_rules(frame(spark, LABELLED_SCHEMA, [])).count() == 0


def test_report_classifies_every_page_without_python_udfs(spark, fleet_dir):
    classified_pages = queries.url_verdicts(spark, fleet_dir)
    assert (
        len(collect_by_id(classified_pages, "page_id"))
        == spark.read.parquet(f"{fleet_dir}/pages.parquet").count()
    )
    assert set(count_row_occurrences(classified_pages, "verdict")) == {"allow", "block"}
    plan = classified_pages._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
