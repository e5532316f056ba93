"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.crf import LinearChainCrf, fit_crf
from assayline.llm.frames import with_struct_fields
from assayline.llm.line_features import FEATURES, extract_line_features
from assayline.llm.words import map_texts, lengths_to_offsets


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 150_000,
    penalty: float = 0.1,
) -> LinearChainCrf:
    """Train the CRF on documents that ``labels`` (doc_id, quality) marks as 1 for good or 0 for bad.

    Documents are sampled by a hash of the id, up to ``max_documents`` documents and ``max_lines`` lines; the longest
    are dropped first to meet the line limit. Each line inherits its document's label, and documents are concatenated in
    pairs so that the CRF also sees good-to-bad transitions. Null ids, null labels and blank texts are ignored, and a
    duplicate id counts once, with its lowest label. With no training data, the model scores every line 0.5.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    sampled_labels = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "is_good")
        .agg(F.max("text").alias("text"))
        .withColumn("lines", F.regexp_count("text", F.lit("\n")) + 1)
        .filter(F.col("text").rlike(r"\S") & (F.col("lines") <= max_lines))
        .select(
            "draw",
            "is_good",
            "lines",
            map_texts(F.col("text"), "array<float>", _feature_lists).alias("features"),
        )
        .withColumn(
            "lines_so_far", F.sum("lines").over(Window.orderBy("lines", "draw"))
        )
        .filter(F.col("lines_so_far") <= max_lines)
        .toArrow()
        .sort_by("draw")
    )
    line_counts = sample["lines"].to_numpy().astype(np.int64)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(np.float64)
    )
    line_labels = np.repeat(sample["is_good"].to_numpy().astype(np.int64), line_counts)
    return fit_crf(
        features,
        line_labels,
        np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2)),
        penalty,
    )


def score_quality(
    documents: DataFrame, model: LinearChainCrf, threshold: float = 0.3
) -> DataFrame:
    """Add ``line_scores``, ``score`` and ``predicted`` to documents, using only their text and without a shuffle.

    ``line_scores`` holds the probability that each line is good, with no limit on the number of lines. ``score`` is
    their mean weighted by visible characters, or 0 for null or blank text. ``predicted`` is 1 if ``score >= threshold``.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores = model.marginals(lines.features, lines.per_text)
        offsets = lengths_to_offsets(lines.per_text)
        weighted_sums, weights = (
            np.add.reduceat(values, offsets[:-1])
            for values in (line_scores * lines.visible, lines.visible)
        )
        # Round off the floating-point differences caused by summing batches of different shapes.
        scores = np.round(weighted_sums / np.maximum(weights, 1), 9)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, line_scores), scores],
            ["line_scores", "score"],
        )

    scored = with_struct_fields(
        documents,
        map_texts(
            F.col("text"), "line_scores array<double>, score double", score_batch
        ),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _feature_lists(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lines.per_text * len(FEATURES)), lines.features.ravel()
    )
