"""Compare row counts with distinct key counts to locate the source of duplicates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.sources.inputs import read_input

# Expected unique key of each stored table.
INTENDED_KEYS = {
    "bronze_production": ("period", "country_id"),
    "production_revisions": ("period", "country_id"),
    "bronze_exchange": ("series_id", "data_referencia"),
    "rate_feed": ("series_id", "date_text"),
}


def duplicate_ratio(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Return one row comparing a table's row count with its distinct key count, treating null as a value."""
    total_rows = F.zeroifnull(F.sum("count"))
    distinct_keys = F.count("*")
    ratio = F.try_divide(total_rows, distinct_keys)
    return (
        df.groupBy(*keys)
        .count()
        .select(
            F.lit(table_name).alias("table_name"),
            total_rows.alias("total_rows"),
            distinct_keys.alias("distinct_keys"),
            ratio.alias("ratio"),
            F.floor(ratio).alias("multiple"),
            (total_rows != distinct_keys).alias("has_duplicates"),
        )
    )


def duplicate_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of rows to distinct merge keys for each stored table."""
    audits = [
        duplicate_ratio(read_input(spark, data_dir, name), keys, name)
        for name, keys in INTENDED_KEYS.items()
    ]
    return reduce(DataFrame.union, audits)
