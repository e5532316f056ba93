"""Quote revision history, including the earlier versions that an upsert overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.text import is_positive_finite, number, valid_date
from assayline.operators.ordered import (
    OrderedGroups,
    lag,
    lead,
    running_count,
    total_count,
)
from assayline.operators.quality import any_null
from assayline.operators.rows import with_columns_no_pushdown
from assayline.plans.bronze.tables import RATE_KEY
from assayline.plans.rates.feed import LINE_ORDER_COLUMNS
from assayline.sources.inputs import read_input


def _parse_valid_rates(lines: DataFrame) -> DataFrame:
    parsed_lines = with_columns_no_pushdown(
        lines.filter(~any_null(RATE_KEY)), valor_cambio=number(F.col("value_text"))
    )
    return parsed_lines.filter(is_positive_finite(F.col("valor_cambio"))).drop(
        "date_text", "value_text"
    )


def build_revision_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per series and date, with each version's validity interval and delivery count.

    Reverting to an earlier value starts a new version. Redelivered lines are counted once. All columns are derived
    from a single ordering of each quote's lines, which is split across tasks for very frequently polled quotes.
    """
    is_first_occurrence = ~F.col("line_id").eqNullSafe(F.col("previous_line"))
    is_new_version = ~F.col("valor_cambio").eqNullSafe(F.col("previous_value"))
    dated_lines = feed.withColumn("data_referencia", valid_date(F.col("date_text")))
    versions = (
        OrderedGroups.of_any_size(dated_lines, RATE_KEY, LINE_ORDER_COLUMNS)
        .transform(_parse_valid_rates)
        .measure(previous_line=lag("line_id"), previous_value=lag("valor_cambio"))
        .measure(
            position=running_count(is_first_occurrence),
            lines=total_count(is_first_occurrence),
        )
        .transform(lambda lines: lines.filter(is_new_version))
        .measure(
            version=running_count(F.lit(True)),
            next_position=lead("position"),
            valid_to=lead("received_at"),
        )
        .rows()
    )
    return versions.select(
        *RATE_KEY,
        F.col("version").cast("int"),
        "valor_cambio",
        (F.coalesce("next_position", F.col("lines") + 1) - F.col("position")).alias(
            "deliveries"
        ),
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.isnull("next_position").alias("is_current"),
    )


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each quote with its validity interval."""
    return build_revision_history(read_input(spark, data_dir, "rate_feed"))
