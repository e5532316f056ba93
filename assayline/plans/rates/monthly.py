"""Aggregation of daily rates into a monthly Silver panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.functions.periods import date_to_month_number, format_period
from assayline.operators.timeline import Timeline
from assayline.plans.production.regimes import with_regime
from assayline.plans.rates.feed import read_rates
from assayline.settings import PANEL, PanelSettings
from assayline.sources.declarations import Declaration, Partitioning
from assayline.sources.tables import Table, Warehouse

SERIES_MONTH_TIMELINE = Timeline(("series_id",), "month_no")

MONTHLY_RATES = Declaration(
    comment="Silver: exchange rates by month, with changes and regimes.",
    columns="""
        series_id             STRING NOT NULL COMMENT 'Merge key: the series',
        period                STRING NOT NULL COMMENT 'Merge key: the month, yyyy-MM',
        rate_days             BIGINT NOT NULL COMMENT 'Days with a rate',
        mean_rate             DOUBLE NOT NULL COMMENT 'Their mean',
        min_rate              DOUBLE NOT NULL COMMENT 'The least',
        max_rate              DOUBLE NOT NULL COMMENT 'The greatest',
        close_rate            DOUBLE NOT NULL COMMENT 'That of the latest day',
        mom_change_pct        DOUBLE          COMMENT 'Percent change of the close from the month before',
        yoy_change_pct        DOUBLE          COMMENT 'The same from twelve months before',
        structural_break_flag STRING NOT NULL COMMENT 'The regime of the month'
    """,
    keys=("series_id", "period"),
    partitioning=Partitioning("year", "int(left(period, 4))"),
    sort_by=("series_id", "period"),
)


def summarise_months(rates: DataFrame) -> DataFrame:
    """Compute the day count and the mean, minimum, maximum and closing rate per series and ``month_no``."""
    return rates.groupBy(
        "series_id", date_to_month_number(F.col("data_referencia")).alias("month_no")
    ).agg(
        F.count("*").alias("rate_days"),
        F.avg("valor_cambio").alias("mean_rate"),
        F.min("valor_cambio").alias("min_rate"),
        F.max("valor_cambio").alias("max_rate"),
        F.max_by("valor_cambio", "data_referencia").alias("close_rate"),
    )


def build_monthly_rates(rates: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Build the monthly panel. Changes use calendar-month offsets and are null if the base month has no rate."""
    lagged_closes = {
        "month_before": SERIES_MONTH_TIMELINE.steps_back("close_rate"),
        "year_before": SERIES_MONTH_TIMELINE.steps_back("close_rate", 12),
    }
    derived_columns = {
        "period": format_period(F.col("month_no")),
        "mom_change_pct": percent_change(F.col("close_rate"), F.col("month_before")),
        "yoy_change_pct": percent_change(F.col("close_rate"), F.col("year_before")),
    }
    monthly_rates = (
        summarise_months(rates).withColumns(lagged_closes).withColumns(derived_columns)
    )
    return MONTHLY_RATES.select_from(with_regime(monthly_rates, settings))


def publish_monthly_rates(
    warehouse: Warehouse,
    rates: DataFrame,
    target: str = "rates_monthly",
    settings: PanelSettings = PANEL,
) -> Table:
    """Build the monthly rate panel and merge it into the ``target`` table."""
    table = warehouse.table(target, MONTHLY_RATES)
    table.merge_histories(build_monthly_rates(rates, settings))
    return table


def monthly_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily rates into a monthly Silver panel with percent changes and regimes."""
    return publish_monthly_rates(
        Warehouse.scratch(spark), read_rates(spark, data_dir)
    ).read()
