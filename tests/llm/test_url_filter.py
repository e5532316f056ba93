import re

import pytest

from assayline.llm.examples import generate_labelled_urls
from assayline.llm.queries import URL_RULES
from assayline.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpora import (
    assert_columns_preserved,
    get_executed_plan,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_labelled_urls(spark))


def make_urls_df(spark, *urls):
    """Build a DataFrame of URLs. All URLs in these tests are synthetic."""
    return make_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "http://casino.example.com/EN/",
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        (
            "http://news.example.net/fr/\nx://y",
            "news.example.net",
            "/fr/\nx://y",
            "net/fr/",
            "block",
        ),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        ("http://É.example.com:80/en/", "É.example.com:80", "/en/", None, "allow"),
        ("http://poker.example.org/de/", "poker.example.org", "/de/", None, "block"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, *[case[0] for case in cases]), model, URL_RULES
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_block_rule_takes_precedence_on_tie(spark, model):
    rules = [Rule("allow", "test", "/"), Rule("block", "test", "/")]
    assert (
        classify_urls(make_urls_df(spark, "x://a.test/"), model, rules).first().verdict
        == "block"
    )


def test_classifies_unseen_urls(spark, model):
    holdout_df = generate_labelled_urls(spark, 600, seed=1).subtract(
        generate_labelled_urls(spark)
    )
    predictions = classify_urls(holdout_df, model).collect()
    assert (
        sum(row.blocked == (row.verdict == "block") for row in predictions)
        >= 0.95 * len(predictions)
        > 500
    )


def test_very_long_path_is_not_truncated(spark, model):
    url = "http://news.test/" + "0/" * 100_000
    classified_df = classify_urls(
        make_urls_df(spark, url, url + "casino-poker-slots"), model
    )
    assert [row.verdict for row in classified_df.orderBy("url").collect()] == [
        "allow",
        "block",
    ]


def test_empty_input_column_collisions_and_physical_plan(spark, model):
    assert classify_urls(make_urls_df(spark), model).count() == 0
    untrained_model = train_url_model(
        make_df(spark, [("x://a", None)], "url string, blocked boolean")
    )
    classified_df = classify_urls(
        with_clashing_columns(
            make_urls_df(spark, "x://casino.test"), "host", "verdict"
        ),
        untrained_model,
    )
    assert not re.search("Python|Exchange", get_executed_plan(classified_df))
    assert_rows_equal(
        classified_df.select("host", "block_score", "verdict"),
        [("casino.test", 0.5, "allow")],
    )
    assert_columns_preserved(classified_df)
