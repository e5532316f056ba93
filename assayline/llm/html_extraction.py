"""Extract the main text of web pages by classifying blocks on shallow text features (Kohlschütter et al., 2010).

Only the parsing into blocks runs in Python. Neighbour features, tree prediction and concatenation are row-level Spark
expressions, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from assayline.llm.fitting import Tree, fit_decision_tree, predict_with_tree
from assayline.llm.frames import let, with_struct_fields
from assayline.llm.html_blocks import BLOCK, text_blocks
from assayline.llm.words import map_texts


def train_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 8,
    min_leaf_size: int = 5,
) -> Tree:
    """Train the block classifier on pages with ``html`` and ``main_text`` (one block per line).

    At most ``max_blocks`` blocks are sampled, by hash. Pages with a null main text are skipped, and a tree trained on
    no blocks rejects every block. The tree splits on markup features first, because word counts and link densities
    mean different things on pages with and without content markup.
    """
    pages_df = labelled_df.dropna(subset="main_text").select(
        F.split("main_text", "\n").alias("lines"), "html"
    )
    blocks_df = pages_df.select("lines", F.inline(_extract_block_features()))
    examples_df = blocks_df.withColumns(
        {
            "is_main": F.array_contains("lines", F.col("text")),
            "draw": F.xxhash64("text"),
        }
    )
    sample = (
        examples_df.drop("lines", "text")
        .orderBy("draw")
        .limit(max_blocks)
        .drop("draw")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    return fit_decision_tree(
        features,
        features.pop("is_main"),
        max_depth,
        min_leaf_size,
        first=("furniture", "content"),
    )


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text``, all blocks of ``html`` classified as main content (one per line), and its length ``n_chars``.

    The text is empty if the page is null, empty or has no such block. Malformed HTML is parsed on a best-effort basis:
    an end tag closes any unclosed descendants, and unmatched end tags are ignored.
    """
    main_blocks = F.filter(
        _extract_block_features(), lambda block: predict_with_tree(tree, block)
    )
    extracted_df = with_struct_fields(
        pages_df, F.struct(F.array_join(main_blocks.text, "\n").alias("text"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _extract_block_features() -> Column:
    """Return a page's blocks, each with the word count and link density of the previous and next block."""
    schema = f"array<{BLOCK}>"
    arrow_type = to_arrow_type(DataType.fromDDL(schema))
    parsed = map_texts(
        F.col("html"),
        schema,
        lambda pages: pa.array(map(text_blocks, pages.to_pylist()), arrow_type),
    )

    def with_neighbour_features(blocks: Column) -> Column:
        def enrich_block(block: Column, idx: Column) -> Column:
            for prefix, neighbour in (
                ("previous", F.get(blocks, idx - 1)),
                ("next", F.get(blocks, idx + 1)),
            ):
                for name in ("words", "link_density"):
                    block = block.withField(
                        f"{prefix}_{name}", F.nvl(neighbour[name], F.lit(0))
                    )
            return block

        return F.transform(blocks, enrich_block)

    return let(parsed, with_neighbour_features)
