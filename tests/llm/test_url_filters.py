"""Test allow/block list rules with hand-written cases, and learned rules against brute force."""

import itertools
import random
import re
import string
from collections import Counter

import pytest

from geomarts.llm import url_filters
from geomarts.llm.url_filters import RuleMiningConfig, classify_urls, learn_rules
from tests.llm.samples import sorted_tuples, with_conflicting_columns, random_words

LABELS_SCHEMA = "url string, blocked boolean"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def tokenize_url(url):
    parts = zip(("host", "path"), url.lower().removeprefix("http://").split("/", 1))
    return {
        f"{part}:{word}"
        for part, text in parts
        for word in re.findall(r"[^\W\d_]+", text)
    }


def make_synthetic_labels():
    """Generate URLs blocked for "casino" or for both "free" and "pills", with 2% label noise."""
    rng, rows = random.Random(0), []
    for n in range(400):
        host = rng.choice(["casino", "free", "news", "wiki"])
        path = rng.choice(["pills", "sport", "maps"])
        blocked = host == "casino" or (host, path) == ("free", "pills")
        tokens = {f"host:{host}", "host:example", f"path:{path}"}
        rows.append(
            (f"http://{host}.example/{path}/{n}", tokens, blocked != (n % 50 == 0))
        )
    return rows


@pytest.fixture(scope="module")
def learned(table):
    rows = [(url, blocked) for url, _, blocked in make_synthetic_labels()]
    dirty_rows = [*rows[:40], ("http://news.example/", None)]
    return learn_rules(
        with_conflicting_columns(table(rows + dirty_rows, LABELS_SCHEMA)),
        RuleMiningConfig(min_support=0.02),
    )


def test_rules_are_minimal_itemsets_meeting_support_and_confidence(learned):
    rows, expected_rules = make_synthetic_labels(), {}
    tokens = sorted(set().union(*(url_tokens for _, url_tokens, _ in rows)))
    for items in (
        items for size in (1, 2, 3) for items in itertools.combinations(tokens, size)
    ):
        labels = [
            blocked for _, url_tokens, blocked in rows if url_tokens >= set(items)
        ]
        is_minimal = not any(
            set(rule_items) < set(items) for rule_items in expected_rules
        )
        if is_minimal and sum(labels) >= max(0.02 * len(rows), 0.9 * len(labels)):
            expected_rules[items] = (sum(labels) / len(rows), sum(labels) / len(labels))
    assert {
        tuple(r["items"]): (r.support, r.confidence) for r in learned.collect()
    } == expected_rules
    assert set(expected_rules) == {("host:casino",), ("host:free", "path:pills")}


def test_uses_longest_list_match_and_falls_back_to_learned_rules(table, learned):
    list_rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        (None, "/", "block"),
    ]
    expected = [
        (
            "HTTP://A.Example.NET/en/X?q#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.net:80/a://b", "É.net:80", "/a://b", None, "allow"),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://big-casino.test", "big-casino.test", "", None, "block"),
        ("http://free.test/Pills#x", "free.test", "/Pills", None, "block"),
        ("http://free.test/maps", "free.test", "/maps", None, "allow"),
        ("http://t/" + "a/" * 20_000, "t", "/" + "a/" * 20_000, None, "allow"),
        ("casino.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_conflicting_columns(
        table([(row[0], "old") for row in expected], "url string, host string")
    )
    classified_df = classify_urls(pages_df, table(list_rules, URL_LIST_SCHEMA), learned)
    assert sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_tuples(expected)


def test_mining_avoids_combinatorial_explosion_with_many_frequent_tokens(table):
    rows = [
        (f"http://a.test/{'/'.join(random_words(60, seed=0))}/{n}", True)
        for n in range(9)
    ]
    rules_df = learn_rules(
        table(
            [*rows, ("http://a.test/", False), ("http://a.test/1", False)],
            LABELS_SCHEMA,
        )
    )
    expected = [
        [token]
        for token in sorted(tokenize_url(rows[0][0]) - tokenize_url("http://a.test/"))
    ]
    assert sorted(rule["items"] for rule in rules_df.collect()) == expected
    assert len(expected) > 20


def test_low_confidence_tokens_form_rule_despite_higher_confidence_template(table):
    # Synthetic sites. Each template token has confidence 0.6; "free" and "pills" each have 0.4.
    template = "/".join(string.ascii_lowercase)
    sites = [
        (f"free.test/pills/{template}", True, 12),
        (f"news.test/maps/{template}", False, 8),
        ("free.test/maps", False, 18),
        ("news.test/pills", False, 18),
    ]
    rows = [
        (f"http://{site}/{n}", label)
        for site, label, count in sites
        for n in range(count)
    ]
    rules_df = learn_rules(table(rows, LABELS_SCHEMA))
    predictive_tokens = ("host:free", "path:pills")
    expected = [
        sorted([token, f"path:{word}"])
        for token in predictive_tokens
        for word in template.split("/")
    ]
    assert sorted(rule["items"] for rule in rules_df.collect()) == sorted(
        [[*predictive_tokens], *expected]
    )
    pages_df = table([("http://free.test/pills",)], "url string")
    assert (
        classify_urls(pages_df, table([], URL_LIST_SCHEMA), rules_df).first().verdict
        == "block"
    )


@pytest.mark.parametrize("short_basket", [10, 20], ids=["by level", "at once"])
def test_rules_for_long_urls_match_brute_force(table, monkeypatch, short_basket):
    monkeypatch.setattr(url_filters, "SHORT_BASKET", short_basket, raising=False)
    # Synthetic paths in which the tokens "a" and "twin" always co-occur.
    rng, rows = random.Random(0), []
    for n in range(300):
        path = {
            word for word in ["a/twin", *"bcdefghijk"] if n < 9 or rng.random() < 0.6
        }
        blocked = path >= {"a/twin", "b"} or path >= set("cde") or path >= set("fghi")
        suffix = "/sure" * (blocked and n % 3 == 0)
        rows.append((f"http://test/{'/'.join(sorted(path))}/{n}{suffix}", blocked))

    total_counts = Counter()
    blocked_counts = Counter()
    for url, blocked in rows:
        tokens = sorted(tokenize_url(url))
        subsets = [
            subset
            for n in range(len(tokens))
            for subset in itertools.combinations(tokens, n + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    expected_rules = {}
    for items in sorted(blocked_counts, key=len):
        metrics = (
            blocked_counts[items] / len(rows),
            blocked_counts[items] / total_counts[items],
        )
        meets_thresholds = metrics[0] >= 0.05 and metrics[1] >= 0.9
        if meets_thresholds and not any(
            set(rule_items) < set(items) for rule_items in expected_rules
        ):
            expected_rules[items] = metrics

    rules = learn_rules(
        table(rows, LABELS_SCHEMA), RuleMiningConfig(min_support=0.05)
    ).collect()
    actual_rules = [
        (tuple(rule["items"]), (rule.support, rule.confidence)) for rule in rules
    ]
    assert sorted(actual_rules) == sorted(expected_rules.items())
    assert {1, 2, 3, 4} <= set(map(len, expected_rules))


def test_allows_all_urls_without_labels_or_rules(table):
    empty_rules_df = learn_rules(table([], LABELS_SCHEMA))
    pages_df = table([("http://a.test/",)], "url string")
    assert [
        row.verdict
        for row in classify_urls(
            pages_df, table([], URL_LIST_SCHEMA), empty_rules_df
        ).collect()
    ] == ["allow"]
    assert (
        classify_urls(
            pages_df.limit(0), table([], URL_LIST_SCHEMA), empty_rules_df
        ).collect()
        == []
    )
