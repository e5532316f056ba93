import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.examples import generate_labelled_pages
from assayline.llm.fitting import Split, fit_decision_tree
from assayline.llm.html_blocks import text_blocks
from assayline.llm.html_extraction import extract_main_text, train_block_tree
from tests.llm.corpora import (
    PAGE_SCHEMA,
    assert_columns_preserved,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.support import make_df

FIRST = prose(1, 36)
SECOND = prose(2, 30)
NOISE = prose(3, 36)
MENU = "<ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul>"

# Synthetic test pages as (HTML, expected main text) pairs.
CASES = {
    "elements": (
        f"<head><title>T</title><script>a='</p>'</script><style>p{{}}</style><body><header><h1>Site</h1></header>"
        f"<nav>{MENU}</nav><div>{NOISE}</div><article><header><h1>Head</h1>By someone</header><p>{FIRST}"
        f"<div class='inline-ad'>{NOISE}</div><p>Yes.<form>{NOISE}<input></form><p hidden>x</p><!-- note -->"
        f"<section id=comments><article><p>{NOISE}</article></section></article><aside>{NOISE}</aside><footer>{NOISE}",
        f"Head\n{FIRST}\nYes.",
    ),
    "class names": (
        f"<body class=sidebar><div class=cookieNotice>{NOISE}</div><div class='page has-sidebar'>"
        f"<div class='post tag-social'><p>{FIRST}</p><h2>More</h2>{MENU}<p>{SECOND}</p></div></div>",
        f"{FIRST}\nMore\n{SECOND}",
    ),
    "no marks": (
        f"<table><tr><td>{MENU}<td><p>{FIRST}<p>{SECOND}<tr><td>{MENU}<td>© 2020 Someone</table>",
        f"{FIRST}\n{SECOND}",
    ),
    "a form around everything": (
        f"<form><nav>{NOISE}</nav><main><p>{FIRST}</main></form>",
        FIRST,
    ),
    "a form around an unmarked page": (
        f"<form>{MENU}<div><h1>Head</h1><p>{FIRST}</div></form>",
        f"Head\n{FIRST}",
    ),
    "a layout named after its sidebar": (
        f"<div class='layout sidebar-right'><article><h2>Head</h2><p>{FIRST}</article><aside>{NOISE}</aside></div>",
        f"Head\n{FIRST}",
    ),
    "a teaser beside an empty article": (
        f"<article></article><div class=sidebar><article><p>{NOISE}</div>",
        "",
    ),
    "only a form": (f"<form><p>{NOISE}<input></form>", ""),
    "an article that is open to comments": (
        f"<article class='post comments-open'><p>{FIRST}</article>",
        FIRST,
    ),
    "headings that are linked, anchored or in a header": (
        f"<article><h1><a href=/x>Head of it</a></h1><p>{FIRST}<h2 id=related-work>Related work</h2><p>{SECOND}"
        f"<section><header><h2>Part</h2></header><p>{FIRST}</section></article>",
        f"Head of it\n{FIRST}\nRelated work\n{SECOND}\nPart\n{FIRST}",
    ),
    "an advert inside a paragraph": (
        f"<article><p>{FIRST} <span class=ad>Buy now</span></article>",
        FIRST,
    ),
    "comments known by their heading": (
        f"<article><p>{FIRST}</article><section><h2>3 Comments</h2><article><p>{NOISE}</article></section>",
        FIRST,
    ),
    "a part of the article called comments": (
        f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}</article>",
        f"{FIRST}\nComments\n{SECOND}",
    ),
    "nameless boxes": (
        f"<div>{NOISE}</div><div><div><h1>Head</h1><div><p>{FIRST}<p>Yes.<p>{SECOND}</div></div>"
        f"<div><p>{NOISE}</p>{MENU}</div></div><div>{NOISE}</div>",
        f"Head\n{FIRST}\nYes.\n{SECOND}",
    ),
    "a lead in a box of its own": (
        f"<div>{MENU}</div><div><h1>Head</h1><p>{SECOND}</div><div><p>{FIRST}<p>{FIRST}</div>",
        f"Head\n{SECOND}\n{FIRST}\n{FIRST}",
    ),
    "references and white space": (
        "<article><p> A&amp;B \n\t&lt;i&gt; <b>caf&eacute;<br>&#x1F600;<p>un<i>broken</i> <a href=x>link</a> here</div>",
        "A&B <i> café 😀\nunbroken link here",
    ),
    "deep and very long": (
        "<article>"
        + "<div>" * 20_000
        + f"<p>{FIRST}" * 5000
        + "<p>End &#"
        + "9" * 5000,
        f"{FIRST}\n" * 5000 + "End \ufffd",
    ),
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (MENU, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def test_decision_tree_splits_at_label_boundaries():
    features = {
        "noise": np.array([1, 2, 1, 2, 1, 2]),
        "words": np.array([1, 2, 4, 6, 8, 9]),
    }
    labels = np.array([False, False, True, True, False, False])
    assert fit_decision_tree(features, labels, 5, 1) == Split(
        "words", 3, False, Split("words", 7, True, False)
    )
    assert fit_decision_tree(features, labels, 0, 1) is False


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_article_text(spark, tree, case):
    html, expected = CASES[case]
    row = extract_main_text(
        make_df(spark, [(1, None, html)], PAGE_SCHEMA), tree
    ).first()
    assert (row.text, row.n_chars) == (expected, len(expected))


def test_extraction_error_rate_is_low_on_unseen_pages(spark, tree):
    mismatched_words = total_words = 0
    for row in extract_main_text(
        generate_labelled_pages(spark, 90, seed=1), tree
    ).collect():
        mismatched_words += sum(
            len(line.split())
            for line in set(row.text.split("\n")) ^ set(row.main_text.split("\n"))
        )
        total_words += len(row.main_text.split())
    assert mismatched_words < 0.02 * total_words


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<![|<?|<!--|&#|&|'|=| |p|h1|li|a|main|header|article|script|x".split(
                "|"
            )
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    assert all(
        text == text.strip() != "" and 0 <= link_density <= 1
        for text, _, link_density, *_ in text_blocks("".join(fragments))
    )


def test_handles_empty_input_duplicates_and_column_name_collisions_without_shuffle(
    spark, tree
):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA), tree).count() == 0
    assert train_block_tree(generate_labelled_pages(spark, 0)) is False
    pages_df = with_clashing_columns(
        make_df(spark, [(None, None, "<article>One")] * 2, PAGE_SCHEMA),
        "text",
        "n_chars",
    )
    extracted_df = extract_main_text(pages_df, tree).filter("n_chars = 3")
    assert get_executed_plan(extracted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(extracted_df)
    assert extracted_df.count() == 2
    assert_columns_preserved(extracted_df)
