"""Detect case and whitespace variants of country IDs, which split a country's history because IDs match exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.rows import top_n_per_group
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize


def find_id_variants(records: DataFrame) -> DataFrame:
    """Return each country ID with its record count and the country's canonical (most frequent) ID and name.

    IDs are grouped ignoring case and surrounding spaces. Ties go to the ID or name that sorts first.
    """
    counts = materialize(
        records.filter(F.isnotnull("country_id"))
        .groupBy("country_id", "country_name")
        .count()
        .withColumn("family", F.upper(F.trim("country_id")))
    )

    def count_records_by(column: str) -> DataFrame:
        return (
            counts.filter(F.isnotnull(column))
            .groupBy("family", column)
            .agg(F.sum("count").alias("records"))
        )

    def get_most_frequent(column: str, output_col: str) -> DataFrame:
        top_values = top_n_per_group(
            count_records_by(column),
            ["family"],
            [F.desc("records"), F.asc(column)],
            1,
            "place",
        )
        return top_values.select("family", F.col(column).alias(output_col))

    is_variant = F.col("country_id") != F.col("main_id")
    return (
        count_records_by("country_id")
        .join(get_most_frequent("country_id", "main_id"), "family")
        .join(get_most_frequent("country_name", "main_name"), "family", "left")
        .select(
            "country_id",
            "records",
            "main_id",
            "main_name",
            is_variant.alias("is_variant"),
        )
    )


def country_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of country IDs and map each to its canonical ID and name."""
    return find_id_variants(read_input(spark, data_dir, "bronze_production"))
