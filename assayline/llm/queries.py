"""Report queries that run each corpus operator on its full table in a data directory, returning one row per input row."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.corpus import null_to_empty, read_corpus_table
from assayline.llm.decontamination import find_contamination
from assayline.llm.examples import generate_labelled_pages, generate_labelled_urls
from assayline.llm.html_extraction import extract_main_text, train_block_tree
from assayline.llm.licenses import scan_licenses
from assayline.llm.mixing import plan_mix, prose_quality, cyclic_source_weights
from assayline.llm.near_duplicates import find_duplicate_clusters
from assayline.llm.quality_classifier import score_quality, train_line_model
from assayline.llm.quality_rules import apply_quality_rules
from assayline.llm.sharding import shard_documents
from assayline.llm.url_filter import Rule, classify_urls, train_url_model
from assayline.llm.warc import read_warc, resolve_revisits, write_warc
from assayline.sources.scratch import new_scratch_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)

# DuckDB reference queries for the two reports that can be fully expressed in SQL. Tests compare the reports with them.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id, least(len(words), 10) AS width, words[start:start + 9] AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT number, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
        unnest([words[place:place + width - 1] FOR place IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT number, id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM phrases JOIN windows USING (width, phrase))
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (number)
WHERE NOT is_item
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and add a digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        train_block_tree(generate_labelled_pages(spark)),
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read the records back."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "warc"),
        datetime.now(UTC),
    )
    return resolve_revisits(read_warc(archives))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to the trained classifier."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        train_url_model(generate_labelled_urls(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return find_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("fingerprint")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, repetition and distance from reference prose, and whether it passes the rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "language",
        "word_distance",
        "class_distance"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, and add a checksum of its text."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(null_to_empty("text"))
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(documents).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix of 150% of the corpus, capped at two epochs per source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        documents, cyclic_source_weights(SOURCE_WEIGHTS), prose_quality()
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set used to evaluate the classifier. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality and whether its label was held out from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        documents, train_line_model(documents, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by exact phrase match or by the wording of a known notice."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
