"""Read corpus tables and compute document fingerprints and join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables from a data directory. Tables may have additional columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``pages``: page_id, url, html
    - ``benchmark``: item_id, text
    - ``labels``: doc_id, quality (1 for good, 0 for bad)
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def null_to_empty(column_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(column_name), F.lit(""))


def text_fingerprint() -> Column:
    """Return a 16-byte hash shared by documents with identical text. Null texts match only for the same ``doc_id``."""
    hash_input = F.coalesce(
        F.concat(F.lit("+"), "text"), F.concat_ws("", F.lit("-"), "doc_id")
    )
    return F.unhex(F.md5(hash_input))


def document_key(fingerprint: Column) -> Column:
    """Build a join key from the text fingerprint and id. Unlike the id alone, it is safe with duplicate or null ids."""
    return F.concat(fingerprint, F.concat_ws("", "doc_id").cast("binary"))
