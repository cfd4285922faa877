"""Tests for URL filter rules and the trained classifier. All URLs are synthetic test data."""

import re

import pytest
from pyspark.sql import functions as F

from feedhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlModel, classify_urls
from feedhouse.session import create_literal_df
from tests.llm.corpora import generate_text
from tests.support import get_physical_plan, collect_sorted_tuples

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(ALLOW, "a.test", "/"),
    UrlRule(BLOCK, "test", "/ab"),
]
BLOCK_ALL_MODEL = UrlModel(5.0, [0.0])


def run_url_filter(spark, urls, model, rules, *columns):
    pages_df = create_literal_df(
        spark, enumerate(urls), "page_id int, url string"
    ).withColumn("host", F.lit("mine"))
    return [
        row[1:]
        for row in collect_sorted_tuples(
            classify_urls(pages_df, model, rules), "page_id", *columns
        )
    ]


def create_labelled_urls(spark, rows):
    return create_literal_df(spark, rows, "url string, blocked boolean")


def test_parses_host_and_path(spark):
    cases = {
        "https://WWW.Example.COM/En/a?b=/c#d": ("www.example.com", "/En/a"),
        "http://Ünï.test?x=http://other.test/y": ("Ünï.test", ""),
        "ftp://user@host.test:21#/x": ("user@host.test:21", ""),
        "file:///a\nb/c://d": ("", "/a\nb/c://d"),
        "example.com/en/": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    assert run_url_filter(spark, cases, BLOCK_ALL_MODEL, [], "host", "path") == list(
        cases.values()
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    cases = {
        "http://example.com/en/x": ("example.com/en/", BLOCK),
        "http://m.www.example.com/en/": ("www.example.com/en/", ALLOW),
        "http://notexample.com/en/x": ("com/", ALLOW),
        "http://example.com/EN/": ("com/", ALLOW),
        "http://a.test/abc": ("test/ab", BLOCK),
        "http://example.com": (None, BLOCK),
        "http://telecom/" + "é" * 100_000: (None, BLOCK),
        None: (None, BLOCK),
    }
    assert (
        run_url_filter(
            spark, [*cases, *cases], BLOCK_ALL_MODEL, RULES, "rule", "verdict"
        )
        == list(cases.values()) * 2
    )
    with pytest.raises(ValueError, match="neither"):
        run_url_filter(spark, [], BLOCK_ALL_MODEL, [UrlRule("maybe", "com")])


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    def make_example(seed):
        site, page = generate_text(seed, 2).split()
        category = seed % 10
        return (
            f"https://{site}{'casino' * (category == 0)}.test/{page}/{'buy-pills' * (category == 1)}{seed}",
            category < 2,
        )

    training_rows = [
        *map(make_example, range(800)),
        (None, True),
        ("http://a.test", None),
    ]
    model = UrlModel.fit(create_labelled_urls(spark, training_rows), max_examples=600)
    urls, labels = zip(*map(make_example, range(1000, 1300)))
    verdicts = run_url_filter(spark, urls, model, [], "verdict")
    assert (
        sum(
            (verdict == BLOCK) == should_block
            for (verdict,), should_block in zip(verdicts, labels)
        )
        >= 297
    )
    assert not re.search(
        "Python|Exchange|Join",
        get_physical_plan(
            classify_urls(spark.range(1).selectExpr("'' || id url"), model)
        ),
    )


def test_handles_insufficient_labels_and_empty_input(spark):
    for rows, verdict in (
        ([], ALLOW),
        ([("http://a.test", True)], BLOCK),
        ([("http://a.test", False)], ALLOW),
    ):
        assert run_url_filter(
            spark,
            ["http://b.test/"],
            UrlModel.fit(create_labelled_urls(spark, rows)),
            [],
            "verdict",
        ) == [(verdict,)]
    assert run_url_filter(spark, [], BLOCK_ALL_MODEL, RULES, "verdict") == []
