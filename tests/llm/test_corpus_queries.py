"""Validate reports on the shared test tables against reference SQL, held-out labels and known page content."""

import html
import re
from collections import Counter

import duckdb
import pytest

from assayline.llm import queries
from assayline.llm.corpus import read_corpus_table
from tests.support import assert_rows_equal, collect_tuples


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["benchmark_contamination", "warc_round_trip"],
)
def test_report_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_tuples(expected))


def test_main_text_matches_article_element(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n".join(filter(None, lines))

    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in read_corpus_table(spark, data_dir, "pages").collect()
    ]
    assert_rows_equal(
        queries.page_main_text(spark, data_dir).select("page_id", "text"), expected
    )


def test_classifier_accuracy_on_held_out_labels(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.97 * len(rows) > 50


def test_quality_rules_agree_with_labels(spark, data_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir).filter(
        "NOT base_failed"
    )
    rows = verdicts_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    counts = Counter((row.quality, row.kept) for row in rows)
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.1 * counts[0, False]
    )


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_classes", "document_shards", "source_mix", "license_findings"],
)
def test_report_has_one_row_per_document(spark, data_dir, name):
    actual = getattr(queries, name)(spark, data_dir).toArrow().select(["doc_id"])
    assert_rows_equal(
        actual, read_corpus_table(spark, data_dir, "documents").select("doc_id")
    )


def test_every_page_has_url_verdict(spark, data_dir):
    verdict_counts = Counter(
        row.verdict for row in queries.url_verdicts(spark, data_dir).collect()
    )
    assert set(verdict_counts) == {"allow", "block"}
    assert verdict_counts.total() == read_corpus_table(spark, data_dir, "pages").count()
