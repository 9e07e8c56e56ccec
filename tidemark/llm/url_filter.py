"""Allow or block URLs using only DataFrame operations. Rules take precedence, with boosted trees as the fallback.

The model uses only lexical URL features and the block rates of labelled URLs with the same host suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import DataFrame

from tidemark.functions.text import literal
from tidemark.llm.boosting import BoostedTrees
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize_as_table

# Keywords found in the hostnames of gambling, adult, drug and piracy sites.
ABUSE_WORDS = tuple(
    "adult bet bets casino escort lottery pills poker porn slots torrent viagra warez xxx".split()
)

# Pseudo-count used to smooth each suffix's block rate towards a prior of 50%.
_PRIOR_URLS = 4
# Host suffix lengths to compute statistics for: the last DNS label and the last two.
_SUFFIX_LABELS = (1, 2)


def _regexp_count(text: str, pattern: str) -> str:
    return f"regexp_count({text}, {literal(pattern)})"


def _entropy(text: str) -> str:
    """Build SQL for the Shannon entropy of the characters in ``text``, in bits."""
    frequency_sql = f"(length({text}) - length(replace({text}, letter))) / greatest(1, length({text}))"
    frequencies_sql = (
        f"transform(array_distinct(split({text}, '')), letter -> {frequency_sql})"
    )
    return f"aggregate({frequencies_sql}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))"


FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _regexp_count("host", "[^.]+"),
    "path_depth": _regexp_count("path", "[^/]+"),
    "host_hyphens": _regexp_count("host", "-"),
    "digit_ratio": f"{_regexp_count('url', '[0-9]')} / greatest(1, length(url))",
    "host_digit_ratio": f"{_regexp_count('host', '[0-9]')} / greatest(1, length(host))",
    "entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "n_parameters": _regexp_count("query", "[^&;]+"),
    "n_escapes": _regexp_count("url", "%[0-9A-Fa-f]{2}"),
    "extension_length": f"length(regexp_extract(path, {literal(r'[.]([A-Za-z0-9]{1,5})$')}))",
    **{
        name: name
        for n in _SUFFIX_LABELS
        for name in (f"suffix_{n}_urls", f"suffix_{n}_blocked")
    },
}


@dataclass(frozen=True)
class Rule:
    """Matches URLs on the lowercase ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule can allow or block, but not {self.verdict}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def condition(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier and the lookup table for its host suffix features."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(cls, labelled_df: DataFrame, n_trees: int = 12, depth: int = 3) -> UrlModel:
        """Train on the ``url`` column and the boolean ``blocked`` label, ignoring rows with a null label."""
        train_df = _parse_urls(labelled_df.where("blocked IS NOT NULL"), "blocked")
        suffixes = ", ".join(
            f"struct({n} AS n_labels, {_host_suffix(n)} AS suffix)"
            for n in _SUFFIX_LABELS
        )
        counts_df = aggregate(
            train_df.selectExpr("blocked", "fold", f"inline(array({suffixes}))"),
            ["n_labels", "suffix", "fold"],
            n_urls="count(*)",
            n_blocked="count_if(blocked)",
        )
        stats_df = materialize_as_table(counts_df)
        features_df = _with_suffix_stats(train_df, stats_df)
        return cls(
            BoostedTrees.fit(
                features_df, list(FEATURES.values()), "blocked", n_trees, depth
            ),
            stats_df,
        )


def label_urls(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return each ``url`` with a heuristic ``blocked`` label, for :meth:`UrlModel.fit` when no labelled data exists.

    A matching rule determines the label. Otherwise, a URL is blocked only if a word in its host is in ``abuse_words``.
    """
    is_abusive = f"arrays_overlap(split(host, '[^a-z]+'), array({', '.join(map(literal, abuse_words))}))"
    return _parse_urls(pages).selectExpr(
        "url",
        f"nvl({_longest_matching_rule(rules)}.verdict = 'block', {is_abusive}) AS blocked",
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Classify each ``url`` and return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule determines the verdict, with ties going to the first one listed. If no rule matches,
    ``rule`` is null and the URL is blocked if the model's score exceeds ``max_score``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. Both are empty for null URLs and URLs without ``://``, which are still scored. Each row
    is classified independently and without truncation, including duplicates and rows with null ids. Input columns other
    than ``page_id`` and ``url`` are ignored. Empty input returns an empty DataFrame.
    """
    scored_df = _with_suffix_stats(
        _parse_urls(pages, "page_id"), model.suffixes
    ).selectExpr(
        "page_id",
        "host",
        "path",
        f"{_longest_matching_rule(rules)} AS rule",
        f"{model.trees.probability()} AS block_score",
    )
    verdict = f"coalesce(rule.verdict, IF(block_score > {max_score}, 'block', 'allow'))"
    return scored_df.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        f"{verdict} AS verdict",
        "block_score",
    )


def _parse_urls(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    url_pattern = literal(r"://([^/?#]*+)([^?#]*+)\??([^#]*+)")
    return pages.selectExpr(
        *passthrough_columns, "coalesce(url, '') AS url"
    ).selectExpr(
        "*",
        f"translate(regexp_extract(url, {url_pattern}, 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host",
        f"regexp_extract(url, {url_pattern}, 2) AS path",
        f"regexp_extract(url, {url_pattern}, 3) AS query",
        "xxhash64(url) < 0 AS fold",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> str:
    match_exprs = [
        f"IF({rule.condition}, struct({literal(rule.name)} AS name, '{rule.verdict}' AS verdict), NULL)"
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return f"coalesce({', '.join([*match_exprs, 'CAST(NULL AS struct<name: string, verdict: string>)'])})"


def _host_suffix(n_labels: int) -> str:
    return f"substring_index(host, '.', -{n_labels})"


def _with_suffix_stats(urls: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Add the statistics for each host suffix, using out-of-fold values to prevent target leakage."""
    for n in _SUFFIX_LABELS:
        out_of_fold_df = stats_df.where(f"n_labels = {n}").selectExpr(
            "suffix", "NOT fold AS fold", "n_urls", "n_blocked"
        )
        joined_df = lookup_join(
            urls.selectExpr("*", f"{_host_suffix(n)} AS suffix"),
            out_of_fold_df,
            ["suffix", "fold"],
            "left",
        )
        urls = joined_df.fillna(0, ["n_urls", "n_blocked"]).selectExpr(
            *urls.columns,
            f"n_urls AS suffix_{n}_urls",
            f"(n_blocked + {_PRIOR_URLS // 2}) / (n_urls + {_PRIOR_URLS}) AS suffix_{n}_blocked",
        )
    return urls
