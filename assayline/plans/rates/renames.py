"""Publishers rename series without notice. These jobs resolve the current id and merge the histories under it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.chains import resolve_chains
from assayline.plans.rates.feed import LINE_ORDER_COLUMNS, read_rates
from assayline.sources.inputs import read_input


def resolve_renames(catalog: DataFrame) -> DataFrame:
    """Classify each id as ``current`` or ``renamed`` (with ``current_id`` and ``hops``), ``dangling`` or ``loop``."""
    hops = F.col("hops")
    status = (
        F.when(hops == 0, "current").when(hops > 0, "renamed").otherwise(F.col("fate"))
    )
    return resolve_chains(catalog, "series_id", "renamed_to").select(
        "series_id",
        status.alias("status"),
        F.col("end").alias("current_id"),
        hops.cast("int"),
    )


def merge_renamed_series(rates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest rate per current id and date, across all of the series' ids. Unresolved ids are kept as is."""
    id_mapping = (
        resolve_renames(catalog)
        .filter(F.col("status") == "renamed")
        .select("series_id", "current_id")
    )
    latest_quote = F.max(F.struct(*LINE_ORDER_COLUMNS, "valor_cambio", "series_id"))
    return (
        rates.join(id_mapping, "series_id", "left")
        .groupBy(
            F.coalesce("current_id", "series_id").alias("current_id"), "data_referencia"
        )
        .agg(
            latest_quote["valor_cambio"].alias("valor_cambio"),
            latest_quote["series_id"].alias("published_as"),
            F.count("*").alias("ids_quoting"),
        )
    )


def series_rename_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every series id to its current id by following the publisher's rename chain."""
    return resolve_renames(read_input(spark, data_dir, "series_catalog"))


def renamed_series_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rates published under former ids into one history under the current id."""
    return merge_renamed_series(
        read_rates(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )
