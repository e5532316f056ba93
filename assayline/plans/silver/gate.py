"""Preconditions for the panel job and the quality gate for promoting its Silver table."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import is_period, period_year
from assayline.operators import quality
from assayline.operators.quality import (
    QualityCheck,
    GateError,
    Tally,
    at_least,
    at_most,
)
from assayline.plans.silver.panel import PANEL_KEY, with_production
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input, register_input


class PreconditionError(GateError):
    """Raised before any write when the source is empty or has no records for the anchor country."""


def _build_precondition_checks(settings: PanelSettings) -> list[QualityCheck]:
    return [
        QualityCheck("source_has_rows", F.count("*"), at_least(1)),
        QualityCheck(
            "source_has_anchor",
            F.count_if(F.col("country_id") == settings.anchor),
            at_least(1),
        ),
    ]


def profile_source(records: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Return one row with the total and anchor row counts, min and max period strings, and precondition result."""
    rows_check, anchor_check = checks = _build_precondition_checks(settings)
    return records.agg(
        rows_check.observed.alias("total_rows"),
        F.min("period").alias("min_period"),
        F.max("period").alias("max_period"),
        anchor_check.observed.alias("anchor_rows"),
        quality.all_pass(checks).alias("passed"),
    )


def require_preconditions(records: DataFrame, settings: PanelSettings = PANEL) -> None:
    """Raise ``PreconditionError`` listing any failed checks. The scan stops at the first anchor country record."""
    if records.filter(F.col("country_id") == settings.anchor).isEmpty():
        failed_checks = Tally.of(
            quality.evaluate_checks(records, _build_precondition_checks(settings))
        ).failures
        raise PreconditionError(
            f"the source of the {settings.anchor} panel", list(failed_checks)
        )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[name], name) for name in sorted(conditions)])
    )


def _has_regime(label: str) -> Column:
    return F.count_if(F.col("structural_break_flag") == label) > 0


def _missing_regimes(settings: PanelSettings) -> Column:
    """Return expected regimes with no rows. A recent regime is expected once the table reaches its first month."""
    expected = {
        label: F.bool_or(F.col("period") >= start)
        for start, label in settings.regimes.breaks
    }
    expected |= {
        label: F.lit(True)
        for label in settings.regimes.labels[: settings.established_regimes]
    }
    return _matching_condition_names(
        {
            label: is_expected & ~_has_regime(label)
            for label, is_expected in expected.items()
        }
    )


def _build_range_checks(settings: PanelSettings) -> list[QualityCheck]:
    return [
        QualityCheck(
            "min_production", F.min("production_bpd"), at_least(settings.min_bpd)
        ),
        QualityCheck(
            "max_production", F.max("production_bpd"), at_most(settings.max_bpd)
        ),
    ]


def build_panel_checks(settings: PanelSettings = PANEL) -> list[QualityCheck]:
    """Build the Silver quality gate checks (twelve with the default settings)."""
    return [
        QualityCheck("volume", F.count("*"), at_least(settings.min_rows)),
        *[
            QualityCheck(f"nulls_{name}", quality.count_null_rows(name))
            for name in settings.required_columns
        ],
        *_build_range_checks(settings),
        QualityCheck("regimes", F.size(_missing_regimes(settings))),
        QualityCheck("duplicates", quality.count_duplicate_rows(*PANEL_KEY)),
        QualityCheck(
            "mom_coverage",
            quality.non_null_ratio("mom_change_pct"),
            at_least(settings.min_mom_share),
        ),
        QualityCheck(
            "yoy_coverage",
            quality.non_null_ratio("yoy_change_pct"),
            at_least(settings.min_yoy_share),
        ),
    ]


def evaluate_panel_gate(
    silver_df: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Evaluate all checks in a single scan of the Silver rows and return one result per check."""
    return quality.evaluate_checks(silver_df, build_panel_checks(settings))


def _build_detail_aggregates(
    checks: list[QualityCheck], settings: PanelSettings
) -> list[Column]:
    """Build the aggregate expressions for the gate diagnostics."""
    row_count = F.count("*")
    key_count = quality.distinct_keys(*PANEL_KEY)
    details = {
        "failed_checks": _matching_condition_names(
            {check.name: ~check.passes(check.observed) for check in checks}
        ),
        "max_period": F.max("period"),
        "regimes_found": F.sort_array(F.collect_set("structural_break_flag")),
        "regimes_missing": _missing_regimes(settings),
        "total_rows": row_count,
        "distinct_keys": key_count,
        "multiple": F.floor(F.try_divide(row_count, key_count)),
        "needs_rebuild": row_count != key_count,
    }
    return [expr.alias(name) for name, expr in details.items()]


def evaluate_panel_gate_with_details(
    silver_df: DataFrame, settings: PanelSettings = PANEL
) -> tuple[DataFrame, Row]:
    """Return the ``evaluate_panel_gate`` results and table-level diagnostics from a single scan.

    The diagnostics are the ``compute_gate_details`` metrics plus a ``has_anchor`` flag.
    """
    checks = build_panel_checks(settings)
    has_anchor = (F.count_if(F.col("country_id") == settings.anchor) > 0).alias(
        "has_anchor"
    )
    metric_columns = [
        check.observed.cast("double").alias(check.name) for check in checks
    ]
    metrics = silver_df.agg(
        *metric_columns,
        F.struct(*_build_detail_aggregates(checks, settings), has_anchor).alias(
            "details"
        ),
    ).toArrow()
    results_df = quality.build_check_results(
        silver_df.sparkSession.createDataFrame(metrics), checks
    )
    return results_df, Row(**metrics["details"][0].as_py())


def compute_gate_details(
    silver_df: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Compute gate diagnostics: failed checks, latest period, regimes found and missing, and duplicate key metrics.

    Returns one row for the whole table and one per country. The volume check is skipped at country level.
    """
    checks = build_panel_checks(settings)
    table_df = silver_df.agg(
        F.lit("table").alias("scope"), *_build_detail_aggregates(checks, settings)
    )
    country_aggs = _build_detail_aggregates(
        [check for check in checks if check.name != "volume"], settings
    )
    country_df = silver_df.groupBy(F.lit("country").alias("scope"), "country_id").agg(
        *country_aggs
    )
    return country_df.unionByName(table_df, allowMissingColumns=True)


def explain(details: Row) -> list[str]:
    """Build troubleshooting messages from the ``compute_gate_details`` row of a table that failed the gate."""
    found, missing = (
        ", ".join(labels) or "none"
        for labels in (details.regimes_found, details.regimes_missing)
    )
    messages = [f"regimes found: {found}", f"regimes missing: {missing}"]
    if details.needs_rebuild:
        messages.append(
            f"{details.total_rows} rows for {details.distinct_keys} keys, a multiple of {details.multiple}: "
            "no merge removes them, so drop and rebuild the table"
        )
    return messages


def validate_partitions(
    records: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Run the key, lineage and range checks on the raw records for each year and country."""
    period = F.col("period")
    min_check, max_check = _build_range_checks(settings)
    source_check = QualityCheck("nulls_source", quality.count_null_rows("source"))
    checks = [
        QualityCheck("duplicates", quality.count_duplicate_rows("period")),
        source_check,
        min_check,
        max_check,
    ]
    return (
        with_production(records, settings)
        .withColumn("year", F.when(is_period(period), period_year(period)))
        .groupBy("year", "country_id")
        .agg(
            F.count("*").alias("total_rows"),
            quality.distinct_keys("period").alias("distinct_periods"),
            source_check.observed.alias("null_source_rows"),
            min_check.observed.alias("min_bpd"),
            max_check.observed.alias("max_bpd"),
            (
                ~quality.any_null(["year", "country_id"]) & quality.all_pass(checks)
            ).alias("passed"),
        )
    )


def silver_preconditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Bronze panel and report whether it meets the panel job's preconditions."""
    return profile_source(
        spark.table(register_input(spark, data_dir, "bronze_production"))
    )


def partition_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key, lineage and range checks per year and country to identify partitions that need a reload."""
    return validate_partitions(read_input(spark, data_dir, "bronze_production"))
