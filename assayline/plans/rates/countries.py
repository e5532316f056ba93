"""Country-level exchange rates, and their joins and correlations with production."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import correlation, log_change, percent_change
from assayline.functions.periods import date_to_month_number
from assayline.operators.rows import get_latest_per_key, top_n_per_group
from assayline.plans.rates.feed import LINE_ORDER_COLUMNS, rate_lines, read_rates
from assayline.plans.rates.monthly import SERIES_MONTH_TIMELINE
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, PANEL_KEY, read_panel
from assayline.settings import OFFICIAL_TIER, TRUST_TIERS
from assayline.sources.inputs import read_input


def _with_country(df: DataFrame, catalog: DataFrame) -> DataFrame:
    country_lookup = catalog.filter(F.isnotnull("country_id")).select(
        "series_id", "country_id", "trust_tier"
    )
    return df.join(country_lookup, "series_id")


def _get_monthly_closing_rates(feed: DataFrame) -> DataFrame:
    """Select the last rate per series and month directly from the feed lines, to avoid shuffling daily rates."""
    lines = rate_lines(feed).withColumn(
        "month_no", date_to_month_number(F.col("data_referencia"))
    )
    return get_latest_per_key(
        lines, ["series_id", "month_no"], ["data_referencia", *LINE_ORDER_COLUMNS]
    )


def select_most_trusted_rates(
    rates: DataFrame, catalog: DataFrame, tiers: Sequence[str] = TRUST_TIERS
) -> DataFrame:
    """Select one rate per country and day by trust tier, then lowest series id, with the spread across all sources."""
    tier_rank = F.coalesce(
        *[
            F.when(F.col("trust_tier") == tier, index)
            for index, tier in enumerate(tiers)
        ],
        F.lit(len(tiers)),
    )
    rate_columns = ["series_id", "trust_tier", "valor_cambio"]
    return (
        _with_country(rates, catalog)
        .groupBy("country_id", "data_referencia")
        .agg(
            F.min(F.struct(tier_rank, *rate_columns)).alias("best"),
            F.count("*").alias("sources"),
            percent_change(F.max("valor_cambio"), F.min("valor_cambio")).alias(
                "spread_pct"
            ),
        )
        .select(
            "country_id",
            "data_referencia",
            *[f"best.{name}" for name in rate_columns],
            "sources",
            "spread_pct",
        )
    )


def with_official_rates(
    panel: DataFrame, feed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Join each panel row to its country's latest official rate as of month end, and add the rate's age in days."""
    official_rates = _with_country(
        _get_monthly_closing_rates(feed),
        catalog.filter(F.col("trust_tier") == OFFICIAL_TIER),
    )
    latest_first = [F.desc("data_referencia"), F.asc("series_id")]
    closing_rates = top_n_per_group(
        official_rates, ["country_id", "month_no"], latest_first, 1, "choice"
    )
    rate_columns = ["series_id", "rate_date", "valor_cambio"]
    age_days = F.datediff(F.last_day(F.col("period").cast("date")), "rate_date")
    return COUNTRY_MONTH_TIMELINE.join_as_of(
        panel,
        closing_rates.withColumnRenamed("data_referencia", "rate_date"),
        rate_columns,
    ).select(
        *PANEL_KEY, "production_bpd", *rate_columns, age_days.alias("rate_age_days")
    )


def compute_lagged_correlations(
    panel: DataFrame,
    feed: DataFrame,
    catalog: DataFrame,
    max_lag: int = 3,
    min_pairs: int = 12,
) -> DataFrame:
    """Correlate each series' monthly log change with that of its country's production 0 to ``max_lag``
    months earlier, keeping only results with at least ``min_pairs`` paired observations.
    """
    rate_change = log_change(
        F.col("valor_cambio"), SERIES_MONTH_TIMELINE.steps_back("valor_cambio")
    )
    rate_changes = _get_monthly_closing_rates(feed).select(
        "series_id", "month_no", rate_change.alias("rate_change")
    )
    production_change = log_change(
        F.col("production_bpd"), COUNTRY_MONTH_TIMELINE.steps_back("production_bpd")
    )
    production_changes = panel.select(
        "country_id", "month_no", production_change.alias("production_change")
    )
    return (
        _with_country(rate_changes.filter(F.isnotnull("rate_change")), catalog)
        .withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("month_no", F.col("month_no") - F.col("lag_months"))
        .join(
            production_changes.filter(F.isnotnull("production_change")),
            ["country_id", "month_no"],
        )
        .groupBy("series_id", "lag_months", "country_id")
        .agg(
            F.count("*").alias("pairs"),
            correlation(F.col("rate_change"), F.col("production_change")).alias(
                "correlation"
            ),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def best_rate_by_trust_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per country and day from its most trusted source, with the spread across its sources."""
    return select_most_trusted_rates(
        read_rates(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def production_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich monthly production with the latest official exchange rate as of month end."""
    feed = read_input(spark, data_dir, "rate_feed")
    catalog = read_input(spark, data_dir, "series_catalog")
    return with_official_rates(read_panel(spark, data_dir), feed, catalog)


def rate_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly production changes with the country's exchange rate changes up to three months later."""
    feed = read_input(spark, data_dir, "rate_feed")
    catalog = read_input(spark, data_dir, "series_catalog")
    return compute_lagged_correlations(read_panel(spark, data_dir), feed, catalog)
