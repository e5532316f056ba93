"""Transform raw production records to Silver: cast types, convert units, label regimes, derive changes, fill gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import midpoint, percent_change
from assayline.functions.periods import period_month, period_start, period_year
from assayline.operators.ordered import (
    OrderedGroups,
    lag,
    next_non_null,
    previous_non_null,
)
from assayline.plans.silver.panel import (
    RECORD_ORDER_COLUMNS,
    with_fill,
    with_production,
)
from assayline.plans.silver.tables import SILVER_PRODUCTION
from assayline.settings import PANEL, PanelSettings


def with_silver_columns(
    histories: OrderedGroups, run_time: str, settings: PanelSettings = PANEL
) -> DataFrame:
    """Add the derived Silver columns to ordered histories of ``production_bpd``.

    MoM and YoY changes use lags of 1 and 12 rows, regardless of missing months, and only use reported values.
    Consecutive nulls are all filled with the mean of the nearest non-null values on either side. Leading and
    trailing nulls are not filled.
    """
    period = F.col("period")
    production_bpd = F.col("production_bpd")
    windowed_df = histories.measure(
        _row_before=lag("production_bpd"),
        _twelve_before=lag("production_bpd", 12),
        _figure_before=previous_non_null("production_bpd"),
        _figure_after=next_non_null("production_bpd"),
    ).rows()
    derived_columns = {
        "period_date": period_start(period),
        "year": period_year(period),
        "month": period_month(period),
        "production_tbpd": production_bpd / 1000,
        "mom_change_bpd": production_bpd - F.col("_row_before"),
        "mom_change_pct": percent_change(production_bpd, F.col("_row_before")),
        "yoy_change_pct": percent_change(production_bpd, F.col("_twelve_before")),
        "structural_break_flag": settings.regimes.label(period),
        "is_structural_break": settings.regimes.is_break(period),
        "bronze_timestamp": F.col("ingestion_timestamp"),
        "silver_timestamp": F.lit(run_time).cast("string"),
    }
    return (
        with_fill(
            windowed_df, midpoint(F.col("_figure_before"), F.col("_figure_after"))
        )
        .withColumns(derived_columns)
        .drop("_row_before", "_twelve_before", "_figure_before", "_figure_after")
    )


def build_silver_rows(
    records: DataFrame,
    run_time: str,
    settings: PanelSettings = PANEL,
    one_per_key: bool = False,
) -> DataFrame:
    """Build one Silver row per record, including duplicates and records with malformed keys.

    Set ``one_per_key`` if records are unique by country and valid period. Each history is then bounded by the
    number of months, so skew detection can be skipped.
    """
    build_groups = OrderedGroups if one_per_key else OrderedGroups.of_any_size
    histories = build_groups(
        with_production(records, settings),
        ["country_id"],
        ["period", *RECORD_ORDER_COLUMNS],
    )
    return SILVER_PRODUCTION.select_from(
        with_silver_columns(histories, run_time, settings)
    )
