"""Test corpus generators and helpers. All text is synthetic, including the low-quality samples."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

_COMMON_WORDS = (
    ["the"] * 6
    + ["of", "and"] * 3
    + "to to a a in in that is it was for on with as".split()
)
_SYLLABLES = "ba ko ri mel ton sha ver lin dor pe qua nis ul fen gar wo".split()

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "key _key _key_ _salt _order _piece _group _plan _document node root bucket tile draw lines words rank block "
    "row last digest payload group bin rest weight pos col odd.name"
).split()


def words(seed: int, n_words: int) -> list[str]:
    rng = Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_low_quality_text(seed: int, n_words: int = 120) -> str:
    """Generate prose corrupted in one of four ways, selected by the seed."""
    corrupt_word = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}$$$",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 12),
    )[seed % 4]
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in prose(seed, n_words).split("\n")
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return make_df(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add sentinel columns whose names collide with the operators' internal columns and with ``output_cols``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_cols], F.lit("mine"))
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
