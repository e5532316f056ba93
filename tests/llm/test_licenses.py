import re
from fractions import Fraction
from random import Random

import pytest

from assayline.llm.licenses import BLOCK_END, match_templates, scan_licenses
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

FINDING_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)


@pytest.mark.parametrize("threshold", ["0.5", "0.7", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = Random(1)

    def make_random_text(min_words, max_words):
        return " ".join(
            f"w{int(rng.expovariate(0.2))}"
            for _ in range(rng.randint(min_words, max_words))
        )

    templates = [(f"t{i}", make_random_text(2, 14)) for i in range(15)]
    texts = [".\n".join(make_random_text(0, 25) for _ in range(4)) for _ in range(60)]
    expected = [
        (doc_id, block_index, template_index, float(containment))
        for doc_id, text in enumerate(texts)
        for block_index, block in enumerate(re.split(BLOCK_END, text))
        for template_index, template_words in enumerate(
            set(template.split()) for _, template in templates
        )
        if (
            containment := Fraction(
                len(template_words & set(block.split())), len(template_words)
            )
        )
        >= Fraction(threshold)
    ]
    matches_df = match_templates(
        documents(spark, texts), [*templates, ("wordless", "?")], float(threshold)
    )
    assert len(expected) > 20
    assert_rows_equal(
        matches_df.select("doc_id", "block", "template", "containment"), expected
    )


def test_assigns_labels_from_phrase_and_template_matches(spark):
    texts = [
        "Free UNDER the\nMIT license; cc-by-nc, CC BY NC",
        "This work is licensed under the GNU\nGeneral Public License, version 3.\nAll rights reserved.",
        "Distributed under the GNU Lesser General Public License, version 3",
        "All is well.\nRights matter.\n\nSeats are reserved by the mit licenses",
        "Licensed under CC BY-NC 4.0.",
        prose(1, 120_000) + "\nApache License Version 2",
        None,
        "",
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, texts)).select(*FINDING_COLUMNS),
        [
            (0, 11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
            (1, 15, 0, None, None, "", "all-rights-reserved,gpl-3", 1.0),
            (2, 10, 0, None, None, "", "lgpl-3", 0.9),
            (3, 12, 0, None, None, "", "", 0.0),
            (4, 7, 1, 2, 2, "cc-by-nc", "cc-by-nc", 1.0),
            (5, 120_004, 1, 120_000, 120_000, "apache-2", "apache-2", 0.0),
            (6, 0, 0, None, None, "", "", 0.0),
            (7, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_labels_rows_with_null_or_duplicate_ids_independently(spark):
    notice = "All rights reserved"
    label = "all-rights-reserved"
    docs = documents(
        spark, [notice, notice, "plain", notice, "plain"], [1, 1, 1, None, None]
    )
    result_df = scan_licenses(
        with_clashing_columns(docs, "labels", "score", "n_base", "document", "label")
    )
    assert "Python" not in get_executed_plan(result_df)
    assert_rows_equal(
        result_df.select("doc_id", "labels"),
        [(1, label), (1, label), (1, ""), (None, label), (None, "")],
    )
    assert_columns_preserved(result_df)


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert scan_licenses(documents(spark, ["cc by nc"]), {}, []).first().labels == ""
