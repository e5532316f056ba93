"""Panel samples for manual audits, and approximate quantiles for setting thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.operators.rows import top_n_per_group
from assayline.plans.production.regimes import with_regime
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, PANEL_KEY, read_panel
from assayline.settings import PANEL, PanelSettings
from assayline.sources.scratch import materialize

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def stratified_sample(
    panel: DataFrame, size: int = 50, seed: int = 42, settings: PanelSettings = PANEL
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, stratifying by regime and by whether production is null.

    Rows with the lowest seeded key hash are selected, so the sample is independent of input order and partitioning.
    """
    stratum_columns = ["structural_break_flag", "is_blank"]
    labelled_panel = with_regime(panel, settings).withColumn(
        "is_blank", F.isnull("production_bpd")
    )
    population = materialize(
        labelled_panel.select(
            *PANEL_KEY, "record_id", "production_bpd", *stratum_columns
        )
    )
    hash_order = [F.xxhash64(F.lit(seed), *PANEL_KEY), *map(F.col, PANEL_KEY)]
    # Safe to broadcast: at most two rows per regime.
    stratum_sizes = F.broadcast(
        population.groupBy(stratum_columns).agg(F.count("*").alias("stratum_rows"))
    )
    return (
        top_n_per_group(population, stratum_columns, hash_order, size, "draw")
        .join(stratum_sizes, stratum_columns)
        .select(*population.columns, "stratum_rows")
    )


def compute_change_quantiles(
    panel: DataFrame,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
    settings: PanelSettings = PANEL,
) -> DataFrame:
    """Estimate quantiles of row-to-row percent change per regime, within a relative rank error of ``1 / accuracy``."""
    probabilities = F.lit([float(quantile) for quantile in quantiles])
    return (
        with_regime(panel, settings)
        .withColumn("base", COUNTRY_MONTH_TIMELINE.rows_back("production_bpd"))
        .withColumn("change", percent_change(F.col("production_bpd"), F.col("base")))
        .filter(F.isnotnull("change"))
        .groupBy("structural_break_flag")
        .agg(
            F.count("*").alias("changes"),
            F.percentile_approx("change", probabilities, accuracy).alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(probabilities, "estimates")).alias(
                "quantile", "change_pct"
            ),
        )
        .select("structural_break_flag", "quantile", "changes", "change_pct")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of reported and null months per regime, to check against the source."""
    return stratified_sample(read_panel(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly change per regime across all countries, for setting quality gate thresholds."""
    return compute_change_quantiles(read_panel(spark, data_dir))
