"""Test URL rule matching and evaluate the boosted trees on held-out rows. All hosts are fictitious."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import documents, uses_python_udf
from tests.support.compare import assert_rows_equal, create_df, rows_of
from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.queries import URL_RULES
from tidemark.llm.url_filter import FEATURES, Rule, UrlModel, classify_urls, label_urls

PAGES = "page_id bigint, url string"
LONG_PATH = "/en/" + "x" * 200_000
# Each case is a URL followed by its expected host, path and matching rule.
CASES = [
    ("http://a.net/x", "a.net", "/x", "net/"),
    ("http://net/", "net", "/", "net/"),
    (
        "https://WWW.Example.NET/en/1?q=/de/#top",
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("https://m.example.com/de/#x?y", "m.example.com", "/de/", "example.com/de/"),
    ("ftp://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/"),
    (f"http://example.net{LONG_PATH}", "example.net", LONG_PATH, "example.net/en/"),
    ("http://planet/", "planet", "/", None),
    ("http://a.net", "a.net", "", None),
    ("http://a.net:80/", "a.net:80", "/", None),
    ("http://a.com?next=http://b.net/", "a.com", "", None),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def labelled_url(number):
    rng = random.Random(number)
    name = "".join(rng.choices(["lake", "stone", "mill", "park"], k=2))
    kind = number % 6
    if kind == 0:
        return f"http://{name}.org/{rng.getrandbits(70)}", True
    if kind == 1:
        return f"http://{name}.com/go?a=x&b=y&c=z&d=w", True
    if kind == 2:
        return f"http://{name}.biz/news/{name}", True
    return (
        f"http://{name}.{rng.choice(['com', 'org'])}/news/{name}{rng.choice(['', '?page=2'])}",
        False,
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)] + [
        (0, CASES[0][0]),
        (None, CASES[0][0]),
    ]
    pages_df = documents(spark, rows, PAGES)
    classified_df = classify_urls(
        pages_df, URL_RULES, UrlModel.fit(label_urls(pages_df, URL_RULES), n_trees=2)
    )
    assert not uses_python_udf(classified_df)
    results = rows_of(classified_df)
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert_rows_equal(
        [row[:4] for row in results],
        [(page_id, *CASES[page_id or 0][1:]) for page_id, _ in rows],
    )
    for *_, rule, verdict, score in results:
        assert verdict == verdict_by_rule.get(rule, "block" if score > 0.5 else "allow")


def test_labels_use_rules_then_whole_word_host_matches(spark):
    labels = {
        "a.net/": True,
        "casino.org/fr/": False,
        "big-casino.org/": True,
        "better.org/casino": False,
    }
    pages_df = create_df(
        spark, [(0, f"http://{host_path}") for host_path in labels], PAGES
    )
    assert_rows_equal(
        label_urls(pages_df, URL_RULES),
        [(f"http://{host_path}", blocked) for host_path, blocked in labels.items()],
    )


def test_model_learns_digit_query_parameter_and_suffix_features(spark):
    train_df = create_df(
        spark,
        [*map(labelled_url, range(600)), (None, None)],
        "url string, blocked boolean",
    )
    held_out = {page_id: labelled_url(page_id) for page_id in range(600, 900)}
    pages_df = create_df(
        spark, [(page_id, url) for page_id, (url, _) in held_out.items()], PAGES
    )
    predictions_df = classify_urls(
        pages_df, [], UrlModel.fit(train_df, n_trees=4)
    ).selectExpr("page_id", "verdict = 'block'")
    assert_rows_equal(
        predictions_df,
        [(page_id, blocked) for page_id, (_, blocked) in held_out.items()],
    )


def test_decision_stump_uses_best_split_and_newton_leaf_weights(spark):
    rows = [(x, x % 2, x >= 6) for x in range(8)] * 5 + [(None, None, None)]
    train_df = create_df(spark, rows, "x int, noise int, label boolean")
    model = BoostedTrees.fit(
        train_df, ["noise", "x"], "label", n_trees=1, depth=1, learning_rate=1
    )
    prior = 11 / 42
    hessian = prior * (1 - prior)
    leaf_weights = {
        False: -30 * prior / (30 * hessian + 1),
        True: 10 * (1 - prior) / (10 * hessian + 1),
    }
    expected = [
        (x, 1 / (1 + (1 - prior) / prior * math.exp(-leaf_weights[bool(label)])))
        for x, _, label in rows
    ]
    assert_rows_equal(
        train_df.selectExpr("x", model.probability()), expected, tolerance=1e-4
    )


def test_entropy_feature_matches_character_entropy(spark):
    def entropy(url):
        return math.fsum(
            -n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
        )

    urls = ["", "aaaa", "abcd", "http://é.org/😀😀"]
    expected = [(url, entropy(url)) for url in urls]
    assert_rows_equal(
        create_df(spark, zip(urls), "url string").selectExpr(
            "url", FEATURES["entropy"]
        ),
        expected,
    )


def test_model_without_training_data_allows_urls_and_handles_empty_input(spark):
    empty_df = documents(spark, [], PAGES)
    model = UrlModel.fit(label_urls(empty_df, URL_RULES))
    assert not rows_of(classify_urls(empty_df, URL_RULES, model))
    assert_rows_equal(
        classify_urls(create_df(spark, [(1, None)], PAGES), [], model),
        [(1, "", "", None, "allow", 0.5)],
    )


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("ignore", "net")
