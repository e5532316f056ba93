"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and preserves its schema, including any extra columns; the final
stage also adds the sharding columns. Empty input produces empty output. Auxiliary tables are read from ``sf_dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.corpus import read_corpus_table
from assayline.llm.decontamination import find_contamination, remove_spans
from assayline.llm.mixing import (
    plan_mix,
    prose_quality,
    explode_copies,
    cyclic_source_weights,
)
from assayline.llm.near_duplicates import drop_near_duplicates
from assayline.llm.quality_classifier import score_quality, train_line_model
from assayline.llm.queries import SOURCE_WEIGHTS, is_held_out
from assayline.llm.sharding import shard_documents
from assayline.sources.scratch import new_scratch_path, materialize_to, working_copies

_BATCH_LIMITS = {
    # Spark's default of 4096 rows suits narrow tables. That many full texts bloat an on-heap buffer that grows by doubling.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each Arrow batch sent to Python is held in off-heap memory several times over.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts and, if training labels are available, documents the quality classifier rejects."""
    _limit_batches(spark)
    model = train_line_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return _unpack_documents(
        score_quality(_pack_documents(docs), model).filter(F.col("predicted") == 1)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per cluster (lowest ID). Null texts never count as duplicates."""
    _limit_batches(spark)
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages, recompute ``n_chars`` and drop documents left with no words.

    Uncontaminated documents, including null and empty ones, pass through unchanged.
    """
    _limit_batches(spark)
    cleaned_df = remove_spans(
        find_contamination(
            _pack_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
        )
    )
    n_chars = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _unpack_documents(
        cleaned_df.withColumn("row", F.col("row").withField("n_chars", n_chars))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting 0-2 copies of each document. Null counts as a separate source."""
    packed_df = _pack_documents(docs, "doc_id", "source")
    return _unpack_documents(
        explode_copies(
            plan_mix(packed_df, cyclic_source_weights(SOURCE_WEIGHTS), prose_quality())
        )
    )


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot``. Every row gets a slot, including null and duplicate rows."""
    return shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with working_copies():
            docs = materialize_to(output_path, stage(spark, docs, sf_dir))
    return docs


def _limit_batches(spark: SparkSession) -> None:
    """Reduce the Parquet reader and Arrow batch sizes, without overriding values already set on the session."""
    for key, value in _BATCH_LIMITS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _pack_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``text`` and ``input_cols``, and pack the document into a ``row`` struct so operators cannot overwrite it.

    ``row.text`` is set to null because Spark buffers whole rows during Python evaluation and would hold each text twice.
    """
    return docs.select(
        "text",
        *input_cols,
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )


def _unpack_documents(packed_df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``_pack_documents``, taking ``text`` from the operator's output."""
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
