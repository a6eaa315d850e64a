"""Allow or block URLs using a prefix list and association rules mined from labelled data.

Only DataFrame operations and Spark's built-in FP-growth are used, so rows stay in the JVM. Each
distinct token set is matched once, and every join can be split to handle skew from common tokens.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import stored
from fleetlake.llm.urls import url_host, url_path, url_tokens
from fleetlake.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"


class ListedPrefix(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds that determine which token itemsets become rules.

    Attributes:
        min_support: Minimum fraction of labelled URLs that have both the tokens and the verdict.
        min_urls: Minimum number of such URLs.
        min_confidence: Minimum fraction of the URLs containing the tokens that have the verdict.
        basket_tokens: Maximum number of frequent tokens in a transaction passed to FP-growth, which
            enumerates every subset of a frequent itemset. Longer transactions are mined level-wise,
            one token at a time. Bounds the cost without affecting the rules.
    """

    min_support: float = 0.001
    min_urls: int = 5
    min_confidence: float = 0.8
    basket_tokens: int = 10


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each token set to the rules whose `combination` is a subset of its `tokens`.

    The rules form an inverted index on `key`, the rarest token of each rule.
    """
    probes = token_sets.withColumn("key", F.explode("tokens"))
    return probes.join(rules, "key").where(
        F.size(F.array_except("combination", "tokens")) == 0
    )


def _filter_by_support(df: DataFrame, keys: list[str], min_count: float) -> DataFrame:
    """Sum `urls` and `blocks` by `keys`, keeping groups where either verdict meets `min_count`."""
    totals = df.groupBy(*keys).agg(
        F.sum("urls").alias("urls"), F.sum("blocks").alias("blocks")
    )
    support = F.greatest("blocks", F.col("urls") - F.col("blocks"))
    return totals.withColumn("support", support).where(F.col("support") >= min_count)


class _UrlTransactions:
    """Labelled URLs as transactions for itemset mining, with infrequent tokens removed."""

    def __init__(self, labelled: DataFrame, config: PruningConfig) -> None:
        examples = labelled.select("url", "blocked").dropna().distinct()
        examples = examples.select(
            F.monotonically_increasing_id().alias("example"),
            url_tokens().alias("tokens"),
            F.lit(1).alias("urls"),
            F.col("blocked").cast("int").alias("blocks"),
        )
        examples = stored(examples, "labelled-urls")
        self._least = max(config.min_urls, config.min_support * examples.count(), 1)
        self._is_long = F.size("tokens") > config.basket_tokens

        occurrences = examples.withColumn("key", F.explode("tokens")).drop("tokens")
        self._tokens = stored(
            _filter_by_support(occurrences, ["key"], self._least), "url-tokens"
        )
        by_example = occurrences.join(self._tokens, "key", "left_semi").groupBy(
            "example", "urls", "blocks"
        )
        transactions = by_example.agg(
            F.sort_array(F.collect_list("key")).alias("tokens")
        )
        self._rows = stored(transactions, "url-baskets")
        self._token_sets = _filter_by_support(self._rows, ["tokens"], 1)

    def _counted(self, candidates: DataFrame) -> DataFrame:
        """Return the frequent candidate itemsets with their `key` and counts across all URLs."""
        token_counts = self._tokens.select("key", "urls")
        exploded = candidates.withColumn("key", F.explode("combination")).join(
            token_counts, "key"
        )
        rarest_token = F.min(F.struct("urls", "key")).key.alias("key")
        index = exploded.groupBy(*candidates.columns).agg(rarest_token)
        return _filter_by_support(
            _match_rules(self._token_sets, index), index.columns, self._least
        )

    def mined(self) -> DataFrame:
        """Run FP-growth on short transactions to find itemsets that are frequent for a verdict."""
        verdict = F.when(F.col("blocks") > 0, BLOCK).otherwise(ALLOW)
        short_transactions = self._rows.where(~self._is_long)
        transactions = short_transactions.select(
            F.array_append("tokens", verdict).alias("items")
        )
        fp_growth = FPGrowth(
            minSupport=min((self._least - 0.5) / max(transactions.count(), 1), 1.0),
            numPartitions=int(
                transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ),
        )
        antecedent = F.array_sort(F.array_except("items", F.lit([ALLOW, BLOCK])))
        has_verdict = F.size(antecedent).between(1, F.size("items") - 1)
        itemsets = fp_growth.fit(transactions).freqItemsets.where(has_verdict)
        return self._counted(itemsets.select(antecedent.alias("combination")))

    def grown(self) -> Iterator[DataFrame]:
        """Mine long transactions level-wise (Apriori), yielding non-redundant frequent itemsets.

        An itemset is redundant if a proper subset has only one verdict or matches the same URLs.
        Its supersets are pruned too, so tokens that always co-occur are evaluated only in pairs
        rather than in every subset.
        """
        long_transactions = self._rows.where(self._is_long).select("tokens").distinct()
        if long_transactions.isEmpty():
            return
        itemsets = self._tokens.withColumn("combination", F.array("key"))
        next_token = F.explode(F.array_except("tokens", "combination")).alias("added")
        superset = F.array_sort(F.array_append("combination", F.col("added"))).alias(
            "combination"
        )
        while not itemsets.isEmpty():
            yield itemsets
            subsets = _match_rules(
                long_transactions, itemsets.where(F.col("support") < F.col("urls"))
            )
            extensions = (
                subsets.select("combination", "urls", next_token)
                .distinct()
                .groupBy(superset)
            )
            candidates = extensions.agg(
                F.count("*").alias("parts"), F.min("urls").alias("part_urls")
            )
            frequent = self._counted(
                candidates.where(F.col("parts") == F.size("combination"))
            )
            non_redundant = frequent.where(F.col("urls") < F.col("part_urls"))
            itemsets = stored(
                non_redundant.select(*itemsets.columns), "url-combinations"
            )


def mine_url_rules(
    labelled: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Mine association rules from rows with a `url` and a boolean `blocked`, without sampling.

    A rule is pruned if a proper subset of its tokens predicts the same verdict with at least the
    same confidence. Rows with a null in either column are ignored, duplicate rows count once, and
    empty input produces no rules.

    Returns:
        One row per rule: `combination`, `key`, `verdict`, `support` (URL count) and `confidence`.
    """
    transactions = _UrlTransactions(labelled, config)
    itemsets = reduce(
        DataFrame.unionByName, transactions.grown(), transactions.mined()
    ).distinct()
    rules = itemsets.select(
        "combination",
        "key",
        F.when(2 * F.col("blocks") > F.col("urls"), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
        "support",
        (F.col("support") / F.col("urls")).alias("confidence"),
    )
    rules = stored(
        rules.where(F.col("confidence") >= config.min_confidence), "strong-url-rules"
    )

    specific_rules = rules.select(
        F.col("combination").alias("tokens"), F.struct("*").alias("narrow")
    )
    redundant = _match_rules(specific_rules, rules).where(
        "size(combination) < size(tokens) "
        "AND verdict = narrow.verdict AND confidence >= narrow.confidence"
    )
    non_redundant = rules.join(
        redundant.select("narrow.combination").distinct(), "combination", "anti"
    )
    return stored(non_redundant, "url-rules")


def _longest_prefix(prefixes: Sequence[ListedPrefix]) -> Column:
    """Return the longest matching prefix. The list is a single literal regardless of its size."""
    sorted_prefixes = sorted(
        prefixes, key=lambda p: (len(p.host + p.path), p), reverse=True
    )
    prefix_array = F.from_json(
        F.lit(json.dumps([prefix._asdict() for prefix in sorted_prefixes])),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_prefix(prefix: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), prefix.host)
        )
        return host_matches & F.col("path").startswith(prefix.path)

    return F.get(F.filter(prefix_array, matches_prefix), 0)


def classify_urls(
    pages: DataFrame, rules: DataFrame, prefixes: Sequence[ListedPrefix] = ()
) -> DataFrame:
    """Classify each `url` in `pages` as allowed or blocked.

    The longest match in the manually defined `prefixes` takes precedence, followed by the
    highest-confidence match in the mined `rules`. Unmatched URLs are allowed. Confidence ties are
    broken by support, then in favour of blocking.

    A URL that is null or lacks `://` has an empty host and path and no tokens. Long URLs are not
    truncated, duplicate rows are preserved, and other columns are ignored. Empty input produces
    empty output.

    Returns:
        `page_id`, `host`, `path`, the matching prefix `rule` or null, the `verdict`, and the best
        `mined_rule` with its `confidence` (both null if no mined rule matches).
    """
    urls = pages.select(
        "page_id",
        url_host().alias("host"),
        url_path().alias("path"),
        F.array_join(url_tokens(), " ").alias("words"),
    )
    token_sets = (
        urls.select("words").distinct().withColumn("tokens", F.split("words", " "))
    )
    rank_key = F.struct("confidence", "support", "verdict", "combination")
    best_rules = (
        _match_rules(token_sets, rules)
        .groupBy("words")
        .agg(F.max(rank_key).alias("mined"))
    )
    urls = urls.withColumn("listed", _longest_prefix(prefixes))
    return lookup_join(urls, best_rules, ["words"], "left").select(
        "page_id",
        "host",
        "path",
        F.concat("listed.host", "listed.path").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.combination", " ").alias("mined_rule"),
        "mined.confidence",
    )
