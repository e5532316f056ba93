import math
from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from assayline.llm import near_duplicates
from assayline.llm.components import find_connected_components
from assayline.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from assayline.llm.weighted_minhash import Bags, WeightedMinHashSampler, count_shingles
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, make_df


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts):
    bags = [
        Counter(zip(*[text.split()[offset:] for offset in range(5)])) for text in texts
    ]
    doc_frequency = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(texts)) / (1 + count)))
        for shingle, count in doc_frequency.items()
    }
    weighted_bags = [
        Counter({shingle: count * idf[shingle] for shingle, count in bag.items()})
        for bag in bags
    ]
    edges = [
        (left, right)
        for (left, left_bag), (right, right_bag) in combinations(
            enumerate(weighted_bags), 2
        )
        if (left_bag & right_bag).total() >= 0.8 * (left_bag | right_bag).total()
    ]
    return label_connected_components(len(texts), edges)


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{rng.randrange(10**9)}"
    return edited


def test_shingles_are_counted_per_text():
    bags = count_shingles(pa.array(["a b a b a b a b", None, "A, b", "a b", "!"]), 5)
    assert bags.offsets.tolist() == [0, 2, 2, 3, 4, 4] and bags.weights.tolist() == [
        2,
        2,
        1,
        1,
    ]
    assert bags.shingles[2] == bags.shingles[3]


@pytest.mark.parametrize("size, factor", [(3, 2.0), (40, 1.25), (3000, 4.0)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, factor):
    rng = np.random.default_rng(size)
    shingles = rng.integers(1 << 63, size=size).astype(np.uint64)
    weights = rng.uniform(1, 9, size)
    bags = Bags(
        np.tile(shingles, 2),
        np.concatenate([weights, weights * factor]),
        np.array([0, size, 2 * size]),
    )
    left, right = (
        np.frombuffer(signature, np.uint16)
        for signature in WeightedMinHashSampler(1500).signatures(bags).to_pylist()
    )
    assert (left == right).mean() == pytest.approx(1 / factor, abs=0.04)


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = Random(2)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[tuple(rng.choices(range(200, 400), k=2)) for _ in range(150)],
        (5, 5),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(400, edges))
        if node != root
    ]
    assert_rows_equal(
        find_connected_components(
            make_df(spark, edges + edges[:9], "one bigint, other bigint")
        ),
        expected,
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 12_000])
def test_clusters_match_brute_force_across_tile_sizes(spark, tile_bytes):
    rng, texts = Random(3), [words(seed, 150) for seed in range(30)]
    texts += [apply_random_edits(rng, texts[0], rng.randint(0, 6)) for _ in range(70)]
    texts += [
        apply_random_edits(rng, texts[seed], rng.randint(1, 5))
        for seed in range(1, 15)
        for _ in range(2)
    ]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [words(99, 60) + words(seed, 40) for seed in range(100, 120)]
    texts = [" ".join(tokens) for tokens in texts]
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), NearDuplicateConfig(tile_bytes=tile_bytes)
    )
    cluster_ids = brute_force_clusters(texts)
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert 20 < cluster_ids.count(0) < 70
    assert_rows_equal(clusters_df.drop("fingerprint"), expected)


def test_idf_downweights_common_passages(spark):
    texts = [" ".join(words(1, 104) + words(seed, 10)) for seed in range(10, 60)]
    assert find_duplicate_clusters(documents(spark, texts)).filter("kept").count() == 50
    assert (
        find_duplicate_clusters(
            documents(spark, texts), NearDuplicateConfig(idf_power=0)
        )
        .filter("kept")
        .count()
        == 1
    )


def test_documents_sharing_only_boilerplate_are_not_compared(spark):
    texts = [
        " ".join(words(1, 104) + [f"own{seed}x{pos}" for pos in range(12)])
        for seed in range(400)
    ]
    with patch.object(
        near_duplicates, "_remaining_tiles", wraps=near_duplicates._remaining_tiles
    ) as tiles_spy:
        clusters_df = find_duplicate_clusters(
            documents(spark, texts), NearDuplicateConfig(tile_bytes=3000)
        )
    assert (
        clusters_df.filter("kept").count() == 400
        and tiles_spy.call_args.args[0].count() == 0
    )


def test_handles_null_empty_punctuation_only_and_long_texts(spark):
    long_text = prose(1, 200_000)
    texts = [
        None,
        None,
        "",
        "",
        "?!",
        "Two words",
        "two, words!",
        long_text,
        long_text + " end",
        long_text[: len(long_text) // 2],
    ]
    rows_by_id = collect_by_id(find_duplicate_clusters(documents(spark, texts)))
    assert [rows_by_id[doc_id].class_id for doc_id in range(10)] == [
        0,
        1,
        2,
        2,
        4,
        5,
        5,
        7,
        7,
        9,
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    texts = [prose(1)] * 300 + [
        prose(2),
        prose(2),
        prose(3),
        prose(4),
        prose(4) + " more",
        prose(5),
        prose(5),
    ]
    docs = documents(spark, texts, [*range(10, 310), 1, 1, 1, None, 2, None, None])
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(docs, "kept", "fingerprint")
    )
    assert_columns_preserved(deduplicated_df)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        zip([10, 1, 1, 2, None], [texts[i] for i in (0, 300, 302, 304, 305)]),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_document_in_large_bucket_matches_duplicate_outside_large_buckets(spark):
    originals = [f"{prose(0, 300)} {prose(seed, 120)}" for seed in range(1, 61)]
    duplicates = [
        f"{text} {prose(seed, 30)}" for seed, text in enumerate(originals, 100)
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, originals + duplicates), NearDuplicateConfig(tile_bytes=12_000)
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"),
        [(doc_id, doc_id % 60) for doc_id in range(120)],
    )


def test_large_clusters_sharing_boilerplate_skip_pairwise_comparison(spark):
    texts = [
        " ".join([*words(1, 160), *words(2 + doc_id % 2, 24), f"own{doc_id}"])
        for doc_id in range(200)
    ]
    prune_candidates = near_duplicates._linkable_across_classes
    with (
        patch.object(
            near_duplicates, "_linkable_across_classes", wraps=prune_candidates
        ) as prune_spy,
        patch.object(
            near_duplicates, "_verified", wraps=near_duplicates._verified
        ) as verify_spy,
    ):
        clusters_df = find_duplicate_clusters(
            documents(spark, texts), NearDuplicateConfig(tile_bytes=12_000)
        )
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"),
        [(doc_id, doc_id % 2) for doc_id in range(200)],
    )
    assert prune_spy.called and verify_spy.call_args.args[0].count() == 0


def test_duplicates_with_different_repeat_counts_match_in_large_bucket(spark):
    texts = [
        " ".join(words(seed, 30) * repeats) for seed in range(5) for repeats in (10, 11)
    ]
    cluster_ids = brute_force_clusters(texts)
    assert len(set(cluster_ids)) == 5
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), NearDuplicateConfig(tile_bytes=3000)
    )
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), enumerate(cluster_ids))
