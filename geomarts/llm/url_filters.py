"""URL filtering with an explicit allowlist and blocklist, falling back to learned blocking rules.

A listed rule specifies a host and a path prefix. A learned rule is an itemset of URL tokens that is
frequent among blocked URLs and rare among allowed ones. Rules are mined with FP-growth when URLs
have few frequent tokens, and with a level-wise search when they have many. Both find every rule.
"""

import string
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.tables import row_as_struct
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

# FP-growth enumerates up to 2^n itemsets for a basket of n tokens. If a basket exceeds this size,
# the same rules are mined with the level-wise search instead.
SHORT_BASKET = 10

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_URL_PARTS = ("host", "path", "query")

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "learned_rule", "confidence")


def url_part(url: Column | str, part: str) -> Column:
    """Extract the `host` (ASCII-lowercased), `path` or `query`; empty if the URL has no `://`."""
    extracted = F.regexp_extract(
        F.coalesce(url, F.lit("")), _URL_PATTERN, _URL_PARTS.index(part) + 1
    )
    if part == "host":
        return F.translate(extracted, string.ascii_uppercase, string.ascii_lowercase)
    return extracted


def url_tokens(url: Column | str) -> Column:
    """Return a URL's sorted, distinct lowercase tokens, prefixed by component, e.g. `host:shop`."""

    def tokenize_part(part: str) -> Column:
        words = F.regexp_extract_all(F.lower(url_part(url, part)), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.sort_array(F.array_distinct(F.concat(*map(tokenize_part, _URL_PARTS))))


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds that a token itemset must meet to become a rule.

    The blocked URLs containing the itemset must number at least `min_count`, and make up at least
    `min_support` of all labelled URLs and `min_confidence` of the URLs containing it.
    """

    min_support: float = 0.001
    min_confidence: float = 0.9
    min_count: int = 3


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row, identified by `key`, to every rule whose `items` are a subset of its `tokens`.

    The rules form an inverted index: each is indexed by `token`, its least frequent item.
    """
    probes = rows.select("key", F.explode("tokens").alias("token"))
    candidates = lookup_join(probes, rules, ["token"]).join(rows, "key")
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("uses", "hits")]


def _confidence() -> Column:
    return F.col("hits") / F.col("uses")


def _frequent_tokens(examples: DataFrame, min_hits: int) -> DataFrame:
    """Return tokens in at least `min_hits` blocked URLs, with total `uses` and blocked `hits`.

    Equivalent tokens, which occur in exactly the same URLs, are collected in `twins` and
    represented by a single `token`.
    """
    exploded_tokens = examples.select(
        "key", "blocked", F.explode("tokens").alias("token")
    )
    url_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in range(2))
    )
    token_counts = exploded_tokens.groupBy("token").agg(
        F.count("*").alias("uses"),
        F.count_if("blocked").alias("hits"),
        url_set_hash.alias("urls"),
    )
    return materialize(
        token_counts.filter(F.col("hits") >= min_hits)
        .groupBy("urls", "uses", "hits")
        .agg(F.min("token").alias("token"), F.collect_list("token").alias("twins"))
        .drop("urls")
    )


def _mine_rules_fp_growth(
    baskets: DataFrame,
    basket_counts: DataFrame,
    min_hits: int,
    config: RuleMiningConfig,
) -> DataFrame:
    """Mine all frequent itemsets with FP-growth and return the minimal rules among them."""
    blocked_baskets = baskets.filter("blocked").select(F.col("tokens").alias("items"))
    itemsets = (
        FPGrowth(minSupport=(min_hits - 0.5) / blocked_baskets.count())
        .fit(blocked_baskets)
        .freqItemsets
    )
    itemset_tokens = itemsets.select(
        F.sort_array("items").alias("items"), F.explode("items").alias("token")
    )
    token_counts = (
        basket_counts.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(*_count_aggregates())
    )
    itemset_index = lookup_join(
        itemset_tokens, materialize(token_counts), ["token"]
    ).groupBy("items")
    itemset_index = materialize(
        itemset_index.agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
    )
    itemset_counts = (
        _match_rules(basket_counts, itemset_index)
        .groupBy("items", "token")
        .agg(*_count_aggregates())
    )
    rules = materialize(itemset_counts.filter(_confidence() >= config.min_confidence))
    subset_matches = _match_rules(
        rules.selectExpr("items AS key", "items AS tokens"), rules
    )
    redundant = subset_matches.filter("items <> tokens").selectExpr("tokens AS items")
    return rules.join(redundant, "items", "anti")


def _mine_rules_levelwise(
    weak_tokens: DataFrame,
    basket_counts: DataFrame,
    min_hits: int,
    config: RuleMiningConfig,
) -> DataFrame:
    """Mine the minimal rules Apriori-style, extending candidate itemsets by one token per level.

    A candidate must be frequent and contain no existing rule. Each of its tokens must exclude an
    allowed URL that the other tokens match, or that token would be redundant in any resulting rule.
    It must also match a distinct basket that meets the confidence threshold, since a rule's
    confidence cannot exceed that of the `best` basket it matches.
    """
    candidates = weak_tokens.select(F.array("token").alias("items"), "uses", "hits")
    rules = candidates.limit(0)
    suffix_tokens = F.expr(
        "slice(tokens, array_position(tokens, element_at(items, -1)) + 1, size(tokens))"
    )
    subsets = F.transform("items", lambda item: F.array_remove("items", item))
    while not candidates.isEmpty():
        extended = materialize(
            _match_rules(
                basket_counts, candidates.selectExpr("items", "items[0] AS token")
            )
            .withColumn("added", F.explode(suffix_tokens))
            .groupBy(F.array_append("items", F.col("added")).alias("items"))
            .agg(*_count_aggregates(), F.max(_confidence()).alias("best"))
            .filter(
                (F.col("hits") >= min_hits) & (F.col("best") >= config.min_confidence)
            )
        )
        subset_counts = candidates.selectExpr("items AS part", "uses - hits AS allowed")
        level_itemsets = materialize(
            lookup_join(
                extended.withColumn("part", F.explode(subsets)), subset_counts, ["part"]
            )
            .filter("uses - hits < allowed")
            .groupBy("items", "uses", "hits")
            .count()
            .filter(F.col("count") == F.size("items"))
            .drop("count")
        )
        rules = rules.union(
            level_itemsets.filter(_confidence() >= config.min_confidence)
        )
        candidates = level_itemsets.filter(_confidence() < config.min_confidence)
    return rules


def _mine_multi_token_rules(
    examples: DataFrame, weak_tokens: DataFrame, min_hits: int, config: RuleMiningConfig
) -> DataFrame:
    """Mine minimal rules (`items`, `uses`, `hits`) from tokens below the confidence threshold."""
    exploded_tokens = examples.select(
        "key", "blocked", F.explode("tokens").alias("token")
    )
    tokens_by_frequency = F.expr("sort_array(collect_list(struct(uses, token))).token")
    baskets = materialize(
        lookup_join(exploded_tokens, weak_tokens.select("token", "uses"), ["token"])
        .groupBy("key", "blocked")
        .agg(tokens_by_frequency.alias("tokens"))
    )
    blocked_count, max_basket_size = (
        baskets.filter("blocked").agg(F.count("*"), F.max(F.size("tokens"))).first()
    )
    if not blocked_count:
        return weak_tokens.select(
            F.array("token").alias("items"), "uses", "hits"
        ).limit(0)

    # Aggregate URLs with identical baskets so that each distinct basket is matched only once.
    basket_counts = materialize(
        baskets.groupBy("tokens").agg(
            F.min("key").alias("key"),
            F.count("*").alias("uses"),
            F.count_if("blocked").alias("hits"),
        )
    )
    if max_basket_size > SHORT_BASKET:
        return _mine_rules_levelwise(weak_tokens, basket_counts, min_hits, config)
    return _mine_rules_fp_growth(baskets, basket_counts, min_hits, config).drop("token")


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand rules into all combinations of equivalent tokens, each with its rarest `token`."""
    rule_tokens = rules.withColumn("token", F.explode("items"))
    choices = materialize(
        lookup_join(
            rule_tokens,
            frequent_tokens.selectExpr("token", "twins", "uses AS rarity"),
            ["token"],
        )
        .groupBy("items", "uses", "hits")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rarity, token, twins))).twins AS choices"
            )
        )
    )
    choice_cols = [
        f"pick_{n}" for n in range(choices.agg(F.max(F.size("items"))).first()[0] or 1)
    ]
    for index, col_name in enumerate(choice_cols):
        choices = choices.withColumn(col_name, F.explode_outer(F.get("choices", index)))
    items = F.sort_array(F.array_compact(F.array(*choice_cols)))
    return choices.select(
        items.alias("items"), F.col(choice_cols[0]).alias("token"), "uses", "hits"
    )


def _url_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("url", F.lit("")), 256)).alias("key")


def learn_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Learn blocking rules (`items`, `token`, `support`, `confidence`) from `url` and `blocked`.

    URLs are deduplicated and count as blocked if any of their rows is; null labels are ignored.
    A rule that is a superset of another is dropped, since it would block no additional URLs.
    """
    examples = materialize(
        labelled_urls.filter(F.col("blocked").isNotNull())
        .groupBy(F.coalesce("url", F.lit("")).alias("url"))
        .agg(F.bool_or("blocked").alias("blocked"))
        .select(_url_key(), url_tokens("url").alias("tokens"), "blocked")
    )
    url_count = max(examples.count(), 1)
    min_hits = max(ceil(config.min_support * url_count), config.min_count)

    frequent_tokens = _frequent_tokens(examples, min_hits)
    is_rule = _confidence() >= config.min_confidence
    single_token_rules = frequent_tokens.filter(is_rule).select(
        F.array("token").alias("items"), "uses", "hits"
    )
    multi_token_rules = _mine_multi_token_rules(
        examples, frequent_tokens.filter(~is_rule), min_hits, config
    )
    metrics = (F.col("hits") / url_count).alias("support"), _confidence().alias(
        "confidence"
    )
    return materialize(
        _expand_equivalent_tokens(
            single_token_rules.unionByName(multi_token_rules), frequent_tokens
        ).select("items", "token", *metrics)
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = materialize(
        listed_rules.filter(
            "host IS NOT NULL AND verdict IN ('allow', 'block')"
        ).selectExpr("host AS domain", "coalesce(path, '') AS prefix", "verdict")
    )
    max_domain_depth = (
        rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_domain_depth + 1))
    )
    probes = urls.select(
        "key", "path", F.explode(F.array_distinct(host_suffixes)).alias("domain")
    )
    longest_match = F.expr(
        "max(struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule))"
    )
    return (
        lookup_join(probes, rules, ["domain"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("key")
        .agg(longest_match.alias("longest"))
        .select("key", "longest.rule", "longest.verdict")
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, learned_rules: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, and a `verdict` of allow or block.

    A listed rule (`host`, `path`, `verdict`) matches that host and its subdomains by path prefix.
    The longest match sets the verdict and is returned as `rule`; ties prefer the longer host, then
    block. If no listed rule matches, the URL is blocked when any of `learned_rules` matches. The
    highest-confidence match is returned as `learned_rule` with its `confidence`, even when a listed
    rule overrides it.

    A null URL, or one without `://`, has an empty host and path. Duplicate rows are preserved.
    Input columns pass through, except those replaced by a result column of the same name.
    """
    urls = materialize(
        pages.select(F.coalesce("url", F.lit("")).alias("url"))
        .distinct()
        .select(
            _url_key(),
            url_part("url", "host").alias("host"),
            url_part("url", "path").alias("path"),
            url_tokens("url").alias("tokens"),
        )
    )
    best_learned_matches = (
        _match_rules(urls.select("key", "tokens"), learned_rules)
        .groupBy("key")
        .agg(F.max(F.struct("confidence", "support", "items")).alias("surest"))
        .select(
            "key",
            F.array_join("surest.items", " ").alias("learned_rule"),
            "surest.confidence",
        )
    )
    verdicts = (
        urls.join(_match_listed_rules(urls, listed_rules), "key", "left")
        .join(best_learned_matches, "key", "left")
        .withColumn(
            "verdict", F.expr("coalesce(verdict, nvl2(learned_rule, 'block', 'allow'))")
        )
    )
    passthrough = pages.drop(*_RESULT_COLUMNS)
    keyed_pages = passthrough.select(
        _url_key(), row_as_struct(passthrough).alias("row")
    )
    return lookup_join(
        keyed_pages, verdicts.select("key", *_RESULT_COLUMNS), ["key"]
    ).select("row.*", *_RESULT_COLUMNS)
