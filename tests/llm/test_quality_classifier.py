from itertools import product

import numpy as np
import pytest

from assayline.llm.crf import LinearChainCrf, crf_loss
from assayline.llm.quality_classifier import score_quality, train_line_model
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    make_low_quality_text,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, quality int"
LENGTHS = np.array([3, 1, 5])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_low_quality_text(seed, 20 + seed)
            if seed % 3 == 0
            else prose(seed, 5 + seed)
        )
        for seed in range(240)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(240)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (240, 1),
        (999, 0),
    ]
    return train_line_model(
        documents(spark, [*texts, None]), make_df(spark, labels, LABEL_SCHEMA)
    )


def make_random_chains():
    rng = np.random.default_rng(0)
    return rng.normal(size=10), rng.normal(size=(9, 2)), rng.integers(2, size=9)


def make_model(weights):
    return LinearChainCrf(weights[:6].reshape(3, 2), weights[6:].reshape(2, 2))


def test_marginals_and_likelihood_match_brute_force():
    weights, features, labels = make_random_chains()
    crf = make_model(weights)
    marginals = []
    log_likelihood = 0
    for chain, chain_labels in zip(
        np.split(features, [3, 4]), np.split(labels, [3, 4])
    ):
        padded = np.pad(chain, ((1, 1), (0, 0)))
        emission_scores = np.array(
            [(crf.emissions * padded[i : i + 3]).sum() for i in range(len(chain))]
        )
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        potentials = np.exp(
            paths @ emission_scores
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ paths / potentials.sum())
        log_likelihood += np.log(
            potentials[(paths == chain_labels).all(axis=1)].sum() / potentials.sum()
        )
    assert crf.marginals(features, LENGTHS) == pytest.approx(marginals)
    assert crf_loss(crf, features, labels, LENGTHS)[0] == pytest.approx(-log_likelihood)


def test_gradient_matches_finite_differences():
    weights, features, labels = make_random_chains()
    loss, gradient = crf_loss(make_model(weights), features, labels, LENGTHS)
    perturbed_losses = [
        crf_loss(make_model(weights + step), features, labels, LENGTHS)[0]
        for step in np.eye(10) * 1e-6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_classifies_unseen_documents(spark, model):
    texts = [prose(seed) for seed in range(1000, 1040)] + [
        make_low_quality_text(seed) for seed in range(1040, 1080)
    ]
    predictions_df = score_quality(documents(spark, texts), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(
        predictions_df, [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = f"{prose(1, 216)}\n{make_low_quality_text(1, 72)}"
    row = score_quality(documents(spark, [text]), model).first()
    assert [score > 0.5 for score in row.line_scores] == [True] * 6 + [False] * 2
    non_space_counts = [len(line.replace(" ", "")) for line in text.split("\n")]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=non_space_counts)
    )


def test_scores_blank_very_long_and_duplicate_texts(spark, model):
    long_text = prose(1, 1000) + "\n" + make_low_quality_text(1, 200_000)
    rows_by_id = collect_by_id(
        score_quality(
            documents(spark, [None, "", " \n\t", long_text, prose(2), prose(2)]), model
        )
    )
    assert [rows_by_id[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert (
        rows_by_id[3].score < 0.05
        and len(rows_by_id[3].line_scores) == long_text.count("\n") + 1
    )
    assert rows_by_id[4].score == rows_by_id[5].score


@pytest.mark.parametrize(
    "labels, bounds",
    [([], {}), ([(0, 1)], {"max_documents": 0}), ([(0, 1)], {"max_lines": 3})],
)
def test_score_is_one_half_without_training_data(spark, labels, bounds):
    docs_df = documents(spark, [prose(1)])
    assert (
        score_quality(
            docs_df,
            train_line_model(docs_df, make_df(spark, labels, LABEL_SCHEMA), **bounds),
        )
        .first()
        .score
        == 0.5
    )


def test_empty_input_column_collisions_and_physical_plan(spark, model):
    assert score_quality(documents(spark, []), model).count() == 0
    docs_df = with_clashing_columns(
        documents(spark, [prose(1)]), "score", "quality", "is_good"
    )
    scored_df = score_quality(
        docs_df, train_line_model(docs_df, make_df(spark, [(0, 1)], LABEL_SCHEMA))
    ).filter("predicted = 1")
    assert get_executed_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)
    assert_columns_preserved(scored_df)
