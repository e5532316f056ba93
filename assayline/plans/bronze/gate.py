"""The Bronze quality gate: seven checks that each stored series should pass before it is promoted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators import quality
from assayline.operators.quality import QualityCheck
from assayline.settings import SERIES, SeriesSettings
from assayline.sources.inputs import read_input


def build_content_checks(settings: SeriesSettings = SERIES) -> list[QualityCheck]:
    """Build the six quality checks that depend only on the stored rows of a series."""
    min_rate = F.min("valor_cambio")
    max_rate = F.max("valor_cambio")
    return [
        QualityCheck("metadata", quality.count_null_cells(*settings.required_lineage)),
        QualityCheck("unique_key", quality.count_duplicate_rows("data_referencia")),
        QualityCheck(
            "coverage",
            F.datediff(F.min("data_referencia"), F.lit(settings.covered_since)),
            quality.at_most(0),
        ),
        QualityCheck(
            "critical_nulls", quality.count_null_rows("data_referencia", "valor_cambio")
        ),
        QualityCheck(
            "plausible_range",
            F.when(min_rate > 0, F.try_divide(max_rate, min_rate)),
            quality.below(settings.max_spread),
        ),
        QualityCheck("not_carried_forward", F.count_if("is_carried_forward")),
    ]


def evaluate_series_gate(
    merged_once: DataFrame, merged_twice: DataFrame, settings: SeriesSettings = SERIES
) -> DataFrame:
    """Evaluate seven checks per series, given table snapshots taken after a merge and after its replay.

    In addition to the six content checks, ``idempotent`` counts the rows added by the replay.
    """
    checks = [QualityCheck("idempotent", F.count("*")), *build_content_checks(settings)]
    baseline_counts = merged_once.groupBy("series_id").agg(
        F.count("*").alias("rows_before")
    )
    metrics = (
        quality.compute_check_metrics(merged_twice, checks, ["series_id"])
        .join(baseline_counts, "series_id", "left")
        .withColumn("idempotent", F.col("idempotent") - F.zeroifnull("rows_before"))
    )
    return quality.build_check_results(metrics, checks, ["series_id"])


def audit_series(rates: DataFrame, settings: SeriesSettings = SERIES) -> DataFrame:
    """Return one row per series with the metrics behind ``build_content_checks`` and whether all checks pass."""
    return rates.groupBy("series_id").agg(
        F.count("*").alias("total_rows"),
        quality.distinct_keys("data_referencia").alias("distinct_dates"),
        *[
            quality.count_null_rows(name).alias(f"null_{name}")
            for name in settings.required_lineage
        ],
        quality.count_null_rows("data_referencia", "valor_cambio").alias(
            "critical_null_rows"
        ),
        F.count_if("is_carried_forward").alias("carried_rows"),
        F.min("data_referencia").alias("first_date"),
        F.max("data_referencia").alias("last_date"),
        F.min("valor_cambio").alias("min_value"),
        F.max("valor_cambio").alias("max_value"),
        quality.all_pass(build_content_checks(settings)).alias("passed"),
    )


def stored_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bronze quality gate metrics for each stored series without loading new data."""
    return audit_series(read_input(spark, data_dir, "bronze_exchange"))
