"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Identical texts collapse into one node. Nodes whose signatures match in a band share an LSH bucket, and two nodes in a
bucket have an edge if their weighted Jaccard similarity meets the threshold. Clusters are the connected components of
that graph, computed without enumerating every pair in a bucket:

1. Prune from large buckets the nodes with too many unique shingles to match any other node, such as documents that
   only share a template.
2. Compare each node with the pivot (most representative node) of each of its buckets. This resolves most duplicates.
3. If a bucket still has several clusters, compare the nodes outside the largest cluster with all nodes in the bucket.
   If there are many of them, first prune the nodes with too many shingles unique to their cluster.

Comparisons are split into tiles of bounded size, and each tile emits fewer edges than it has nodes.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.components import find_connected_components
from assayline.llm.corpus import document_key, text_fingerprint
from assayline.llm.frames import unique_column_name, with_group_aggregates
from assayline.llm.weighted_minhash import (
    SAMPLE_BYTES,
    WeightedMinHashSampler,
    count_shingles,
    find_spanning_edges,
)
from assayline.llm.words import map_texts, iter_text_slices
from assayline.operators.skew import broadcast_if_small
from assayline.sources.scratch import materialize, staged

_FEATURES_PER_BLOCK = 1024
# Per-node overhead added to the text size, so that the node count of a tile stays small even for short texts.
_NODE_BYTES = 2048


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    With the default bands, a pair at the threshold shares a bucket with probability 0.998. Document frequencies are
    tracked for ``features`` hashed features, which must be a multiple of 1024 and determines the broadcast size. The
    IDF is raised to ``idf_power``: undamped, it would let each copy's edits outweigh a frequently duplicated text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 20
    band_rows: int = 6
    features: int = 1 << 20
    idf_power: float = 0.5
    tile_bytes: int = 1 << 20
    seed: int = 0


def find_duplicate_clusters(
    documents: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, text ``fingerprint``, ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and that document is the one kept. Null ids sort last, and
    ties go to the smaller fingerprint. Rows with the same id and text get the same result. Texts without words only
    match identical texts, and null texts match nothing. Texts are never truncated. Other input columns are ignored,
    and empty input returns no rows.
    """
    idf = documents.sparkSession.sparkContext.broadcast(
        compute_idf(documents, matching)
    )
    signatures = materialize(_compute_signatures(documents, idf, matching))
    with staged(_get_bucket_members(signatures, matching)) as members, staged(
        _get_member_texts(members, documents)
    ) as texts:
        candidates = _prune_candidates(members, texts, idf, matching)
        roots = find_connected_components(
            _verified(_build_pivot_tiles(candidates), texts, idf, matching)
        )
        remaining_edges = _verified(
            _remaining_tiles(candidates, roots, texts, idf, matching),
            texts,
            idf,
            matching,
        )
        return _assign_cluster_ids(
            signatures, find_connected_components(roots.union(remaining_edges))
        )


def drop_near_duplicates(
    documents: DataFrame, matching: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each cluster from ``find_duplicate_clusters``."""
    key_col = unique_column_name(documents, "key")
    canonical_keys = (
        find_duplicate_clusters(documents, matching)
        .filter("kept")
        .select(document_key(F.col("fingerprint")).alias(key_col))
    )
    distinct_documents = documents.withColumn(
        key_col, document_key(text_fingerprint())
    ).dropDuplicates([key_col])
    return distinct_documents.join(canonical_keys, key_col, "left_semi").drop(key_col)


def compute_idf(documents: DataFrame, matching: NearDuplicateConfig) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed feature over all documents.

    Each task accumulates one counter array, which is summed by block in a single shuffle. Shingles are never shuffled.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(matching.features, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                bags = count_shingles(batch["text"][text_slice], matching.shingle_words)
                np.add.at(counters, bags.features(matching.features), 1)
        yield _pack_blocks(dict(enumerate(counters.reshape(-1, _FEATURES_PER_BLOCK))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_blocks(_sum_blocks(batches))

    schema = "block int, counters binary"
    block_counts = (
        documents.select("text")
        .mapInArrow(count_features, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    blocks = _sum_blocks(block_counts.toArrow().to_batches())
    n_docs = documents.count()
    frequencies = np.concatenate(
        [blocks[block] for block in range(matching.features // _FEATURES_PER_BLOCK)]
    )
    return (
        (1 + np.log((1 + n_docs) / (1 + np.minimum(frequencies, n_docs))))
        ** matching.idf_power
    ).astype(np.float32)


def _pack_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each non-zero block using the smallest integer type that fits its counts."""
    packed = {
        block: counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for block, counts in blocks.items()
        if counts.any()
    }
    return pa.record_batch(
        {
            "block": pa.array(packed, pa.int32()),
            "counters": pa.array(packed.values(), pa.binary()),
        }
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(lambda: np.zeros(_FEATURES_PER_BLOCK, np.uint64))
    for batch in batches:
        for block, packed in zip(
            batch["block"].to_pylist(), batch["counters"].to_pylist()
        ):
            sums[block] += np.frombuffer(
                packed, f"u{len(packed) // _FEATURES_PER_BLOCK}"
            )
    return sums


def _compute_signatures(
    documents: DataFrame, idf: Broadcast, matching: NearDuplicateConfig
) -> DataFrame:
    sampler = WeightedMinHashSampler(matching.bands * matching.band_rows, matching.seed)

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return sampler.signatures(
            count_shingles(texts, matching.shingle_words).scaled(idf.value)
        )

    return documents.select(
        "doc_id",
        text_fingerprint().alias("node"),
        (F.octet_length("text").cast("long") + _NODE_BYTES).alias("load"),
        map_texts(F.col("text"), "binary", compute_minhash).alias("signature"),
    )


def _get_bucket_members(
    signatures: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's number of tile-sized partitions as ``parts``."""
    nodes = signatures.dropna(subset="signature").groupBy("node")
    nodes = nodes.agg(
        *[F.min(name).alias(name) for name in ("doc_id", "load", "signature")]
    )
    band_bytes = matching.band_rows * SAMPLE_BYTES
    band_starts = range(1, matching.bands * band_bytes, band_bytes)
    bucket_keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    ]
    return with_group_aggregates(
        nodes.select(
            "node", "doc_id", "load", F.explode(F.array(*bucket_keys)).alias("bucket")
        ),
        "bucket",
        F.col("node"),
        [
            F.count("*").alias("nodes"),
            _num_partitions(F.sum("load"), matching).alias("parts"),
        ],
        refine=lambda buckets: buckets.filter(F.col("nodes") > 1).drop("nodes"),
    )


def _num_partitions(size_bytes: Column, matching: NearDuplicateConfig) -> Column:
    return F.ceil(size_bytes / matching.tile_bytes)


def _node_partition_id(n_partitions: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), n_partitions)


def _get_member_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the text of each bucket member. Joining on the document key avoids skew from identical texts."""
    member_keys = materialize(
        members.select(document_key(F.col("node")).alias("key")).distinct()
    )
    texts = documents.select(
        text_fingerprint().alias("node"),
        document_key(text_fingerprint()).alias("key"),
        "text",
    )
    return (
        texts.join(broadcast_if_small(member_keys), "key", "left_semi")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, idf: Broadcast, matching: NearDuplicateConfig
) -> DataFrame:
    """Keep members that could match in their bucket and add its ``pivot``, the node with the lowest unique weight share.

    Shingles unique to one node across all large buckets add to every union but to no intersection. Together with the
    bucket's minimum node weight, this gives an upper bound on a node's similarity in a large bucket, so pruning loses
    no edges. The bound does not apply to small buckets, whose other nodes may not have been counted.
    """
    large_bucket_texts = texts.join(
        members.filter(F.col("parts") > 1), "node", "left_semi"
    )
    with staged(_explode_shingles(large_bucket_texts, idf, matching)) as shingles:
        # A shingle counts as shared even if its frequency, and therefore its weight, differs between nodes.
        owner_aggs = [F.min(name).alias(name) for name in ("node", "weight")]
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("nodes"), *owner_aggs
        )
        weights = materialize(
            shingles.select(
                "node", F.col("weight").alias("total"), F.lit(0.0).alias("own")
            )
            .union(
                shingle_stats.filter(F.col("nodes") == 1).select(
                    "node", F.lit(0.0), "weight"
                )
            )
            .groupBy("node")
            .agg(F.sum("total").alias("total"), F.sum("own").alias("own"))
        )
    pivot = F.min(F.struct(F.col("own") / F.col("total"), "node")).node.alias("pivot")
    bucket_aggs = [pivot, F.min("total").alias("lightest")]
    weighted_members = with_group_aggregates(
        members.join(weights, "node", "left"), "bucket", F.col("node"), bucket_aggs
    )
    candidates = weighted_members.filter(
        (F.col("parts") == 1) | _can_reach_threshold(matching)
    )
    return materialize(candidates.select("bucket", "node", "load", "parts", "pivot"))


def _linkable_across_classes(
    placed: DataFrame, texts: DataFrame, idf: Broadcast, matching: NearDuplicateConfig
) -> DataFrame:
    """Given all members of some buckets, keep those that could match a node with a different ``root`` in their bucket.

    Applies the upper bound from ``_prune_candidates`` using the shingles unique to one cluster. This avoids a pairwise
    comparison of two large duplicate clusters that share a template.
    """
    texts_with_roots = texts.join(placed.select("node", "root").distinct(), "node")
    with staged(_explode_shingles(texts_with_roots, idf, matching)) as shingles:
        is_unique_to_cluster = (F.min("root") == F.max("root")).alias("is_own")
        flagged_shingles = with_group_aggregates(
            shingles, "shingle", F.col("node"), [is_unique_to_cluster]
        )
        unique_weight = F.sum(F.col("weight") * F.col("is_own").cast("int")).alias(
            "own"
        )
        weights = materialize(
            flagged_shingles.groupBy("node").agg(
                F.sum("weight").alias("total"), unique_weight
            )
        )
    min_weight = F.min("total").alias("lightest")
    weighted_members = with_group_aggregates(
        placed.join(weights, "node"), "bucket", F.col("node"), [min_weight]
    )
    return materialize(
        weighted_members.filter(_can_reach_threshold(matching)).select(placed.columns)
    )


def _explode_shingles(
    texts: DataFrame, idf: Broadcast, matching: NearDuplicateConfig
) -> DataFrame:
    """Explode each text into one row per distinct ``shingle``, with its ``weight``."""

    def compute_shingle_weights(batch: pa.Array) -> pa.Array:
        bags = count_shingles(batch, matching.shingle_words).scaled(idf.value)
        pairs = pa.StructArray.from_arrays(
            [bags.shingles.view(np.int64), bags.weights], ["shingle", "weight"]
        )
        return pa.ListArray.from_arrays(bags.offsets, pairs)

    shingles = map_texts(
        F.col("text"),
        "array<struct<shingle: bigint, weight: double>>",
        compute_shingle_weights,
    )
    return texts.select(*texts.drop("text").columns, F.inline(shingles))


def _can_reach_threshold(matching: NearDuplicateConfig) -> Column:
    """Check whether a node would meet the threshold if it shared all its non-unique weight with the lowest-weight node."""
    total_weight = F.col("total")
    unique_weight = F.col("own")
    max_similarity = (total_weight - unique_weight) / F.greatest(
        total_weight, F.col("lightest") + unique_weight
    )
    return F.round(max_similarity, 6) >= round(matching.threshold, 6)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a pivot with one partition of the nodes that share a bucket with it."""
    pivot_pairs = (
        members.filter(F.col("node") != F.col("pivot"))
        .groupBy("pivot", "node")
        .agg(F.max("parts").alias("parts"))
    )
    tile_id = F.xxhash64("pivot", _node_partition_id("parts")).alias("tile")
    endpoints = pivot_pairs.select(
        tile_id, F.posexplode(F.array("pivot", "node")).alias("side", "end")
    ).distinct()
    return endpoints.selectExpr(
        "tile", "end AS node", "end AS root", "side = 0 AS probe"
    )


def _filter_multi_cluster_buckets(
    placed: DataFrame, matching: NearDuplicateConfig
) -> DataFrame:
    """Keep the members of multi-cluster buckets and add the root of each bucket's ``largest`` cluster.

    ``inner`` and ``outer`` are the numbers of partitions inside and outside that cluster.
    """
    cluster_sizes = placed.groupBy("bucket", "parts", "root").agg(
        F.sum("load").alias("load")
    )
    buckets = cluster_sizes.groupBy("bucket", "parts").agg(
        F.max(F.struct("load", "root")).root.alias("largest"),
        _num_partitions(F.max("load"), matching).alias("inner"),
        _num_partitions(F.sum("load") - F.max("load"), matching).alias("outer"),
    )
    salted_buckets = buckets.filter(F.col("outer") > 0).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        placed.withColumn("salt", _node_partition_id("parts"))
        .join(salted_buckets.drop("parts"), ["bucket", "salt"])
        .drop("salt")
    )


def _remaining_tiles(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    idf: Broadcast,
    matching: NearDuplicateConfig,
) -> DataFrame:
    """Build tiles covering every pair in a bucket that could merge two clusters and has not been compared yet.

    Partitions outside a bucket's largest cluster are numbered first, and each of them probes every later partition.
    """
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    partition_id = F.col("own")
    other_partition_id = F.col("other")
    placed = _with_roots(members.filter(F.col("node") != F.col("pivot")), roots)
    unresolved = materialize(_filter_multi_cluster_buckets(placed, matching))
    if not (
        large_bucket_members := unresolved.filter(n_outer > 1).select(placed.columns)
    ).isEmpty():
        candidates = _linkable_across_classes(
            large_bucket_members, texts, idf, matching
        )
        unresolved = unresolved.filter(n_outer == 1).unionByName(
            _filter_multi_cluster_buckets(candidates, matching)
        )
    in_largest_cluster = F.col("root") == F.col("largest")
    return (
        unresolved.withColumn(
            "own",
            F.when(in_largest_cluster, n_outer + _node_partition_id(n_inner)).otherwise(
                _node_partition_id(n_outer)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest_cluster, n_outer).otherwise(n_outer + n_inner)
                    - 1,
                )
            ),
        )
        .filter(partition_id != other_partition_id)
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket",
                F.least(partition_id, other_partition_id),
                F.greatest(partition_id, other_partition_id),
            ),
        )
        .select(
            "tile", "node", "root", (partition_id < other_partition_id).alias("probe")
        )
    )


def _verified(
    tiles: DataFrame, texts: DataFrame, idf: Broadcast, matching: NearDuplicateConfig
) -> DataFrame:
    """Compare the nodes in each tile and return edges between the roots of those that match.

    Tiles vary in size, so they are range-partitioned: each task gets roughly an equal share of the rows plus one tile.
    Hash partitioning could put several large tiles in the same task.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = count_shingles(
            tile["text"].combine_chunks(), matching.shingle_words
        ).scaled(idf.value)
        roots = tile["root"].combine_chunks()
        probes = np.flatnonzero(tile["probe"].to_numpy())
        edges = find_spanning_edges(
            bags,
            roots.dictionary_encode().indices.to_numpy(),
            probes,
            matching.threshold,
        )
        left, right = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"left": roots.take(left), "right": roots.take(right)})

    partitioned = tiles.join(texts, "node").drop("node").repartitionByRange("tile")
    return partitioned.groupBy("tile").applyInArrow(
        verify_tile, "left binary, right binary"
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _assign_cluster_ids(signatures: DataFrame, roots: DataFrame) -> DataFrame:
    def with_cluster_stats(nodes: DataFrame) -> DataFrame:
        cluster_aggs = [
            F.min("first").alias("leader"),
            F.sum("copies").alias("class_size"),
        ]
        return with_group_aggregates(
            _with_roots(nodes, roots), "root", F.col("node"), cluster_aggs
        )

    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "node")
    ).alias("first")
    clustered = with_group_aggregates(
        signatures,
        "node",
        F.col("doc_id"),
        [first_doc, F.count("*").alias("copies")],
        with_cluster_stats,
    )
    return clustered.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("class_id"),
        "class_size",
        (
            F.col("leader.doc_id").eqNullSafe(F.col("doc_id"))
            & (F.col("leader.node") == F.col("node"))
        ).alias("kept"),
    )
