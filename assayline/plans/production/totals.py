"""Totals and rankings across countries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import period_year
from assayline.operators.rows import top_n_per_group
from assayline.operators.timeline import Timeline
from assayline.plans.production.regimes import with_regime
from assayline.plans.silver.panel import (
    COUNTRY_MONTH_TIMELINE,
    fill_gaps,
    is_plausible,
    read_panel,
)
from assayline.settings import PANEL, PanelSettings
from assayline.sources.scratch import materialize

# Rollup level names, indexed by Spark's grouping id.
_ROLLUP_LEVELS = ["country_year", "country", "year", "total"]


def _barrels_in_month() -> Column:
    return F.col("production_bpd_filled") * F.day(
        F.last_day(F.col("period").cast("date"))
    )


def compute_annual_rollup(filled_panel: DataFrame) -> DataFrame:
    """Sum total and interpolated barrels per country and year, per country, per year and overall."""
    barrels = _barrels_in_month()
    metrics = {
        "months": F.count("*"),
        "barrels": F.sum(barrels),
        "interpolated_barrels": F.sum(
            F.when(F.col("is_interpolated"), barrels).otherwise(0.0)
        ),
    }
    return (
        filled_panel.filter(F.isnotnull("production_bpd_filled"))
        .groupBy("country_id", period_year(F.col("period")).alias("year"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .cube("country_id", "year")
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            *[F.sum(name).alias(name) for name in metrics]
        )
        .select("level", "country_id", "year", *metrics)
    )


def compute_market_shares(
    filled_panel: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Compute each country's share of barrels per regime and its percentage-point change from the previous regime.

    Both reported and gap-filled values are included if they are within the plausible range.
    """
    regime_column = "structural_break_flag"
    share = F.col("share_pct")
    country_totals = materialize(
        with_regime(filled_panel, settings)
        .filter(
            F.col("production_bpd_filled").between(settings.min_bpd, settings.max_bpd)
        )
        .groupBy("country_id", regime_column)
        .agg(F.count("*").alias("months"), F.sum(_barrels_in_month()).alias("barrels"))
    )
    # Safe to broadcast: one row per regime.
    regime_totals = F.broadcast(
        country_totals.groupBy(regime_column).agg(F.sum("barrels").alias("total"))
    )
    previous_share = Timeline(("country_id",), "regime_no").steps_back("share_pct")
    return (
        country_totals.join(regime_totals, regime_column)
        .withColumn("share_pct", F.try_divide(100 * F.col("barrels"), F.col("total")))
        .withColumn(
            "regime_no",
            F.array_position(F.lit(settings.regimes.labels), F.col(regime_column)),
        )
        .select(
            *country_totals.columns,
            share,
            (share - previous_share).alias("share_change_points")
        )
    )


def get_top_producers(
    panel: DataFrame, top_n: int = 10, settings: PanelSettings = PANEL
) -> DataFrame:
    """Return each month's ``top_n`` producers with their share and prior-year rank, using only plausible values.

    Avoids a full ranking, which would run each month in a single task. The prior-year rank is instead computed by
    counting the countries that ranked above each top producer.
    """
    production = F.col("production_bpd")
    month_no = F.col("month_no")
    plausible_rows = materialize(
        panel.filter(is_plausible(settings)).select(
            "country_id",
            "period",
            month_no,
            production,
            COUNTRY_MONTH_TIMELINE.steps_back("production_bpd", 12).alias("year_ago"),
        )
    )
    top_producers = top_n_per_group(
        plausible_rows,
        ["month_no"],
        [production.desc(), F.asc("country_id")],
        top_n,
        "place",
    )
    monthly_totals = plausible_rows.groupBy("month_no").agg(
        F.sum(production).alias("total")
    )

    # Safe to broadcast: at most ``top_n`` rows per month, regardless of the number of countries.
    prior_year_values = F.broadcast(
        top_producers.filter(F.isnotnull("year_ago")).select(
            (month_no - 12).alias("month_no"),
            "place",
            F.col("country_id").alias("leader"),
            F.col("year_ago").alias("mark"),
        )
    )
    ranks_at_or_above = (production > F.col("mark")) | (
        (production == F.col("mark")) & (F.col("country_id") <= F.col("leader"))
    )
    prior_year_ranks = (
        plausible_rows.join(prior_year_values, "month_no")
        .filter(ranks_at_or_above)
        .groupBy((month_no + 12).alias("month_no"), "place")
        .agg(F.count("*").cast("int").alias("place_year_before"))
    )
    share = F.try_divide(100 * production, F.col("total"))
    return (
        top_producers.join(monthly_totals, "month_no")
        .join(prior_year_ranks, ["month_no", "place"], "left")
        .select(
            "period",
            "place",
            "country_id",
            production,
            share.alias("share_pct"),
            "place_year_before",
        )
    )


def annual_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report barrels produced per country and year, with totals and the interpolated portion."""
    return compute_annual_rollup(fill_gaps(read_panel(spark, data_dir)))


def regime_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's market share and how it changed between consecutive regimes."""
    return compute_market_shares(fill_gaps(read_panel(spark, data_dir)))


def top_producers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten producers per month, with their share and prior-year rank."""
    return get_top_producers(read_panel(spark, data_dir))
