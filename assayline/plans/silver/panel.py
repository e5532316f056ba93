"""Build the panel from raw records: one production value per country and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import to_base_unit
from assayline.functions.periods import is_period, month_number
from assayline.functions.text import finite_number
from assayline.operators.rows import get_latest_per_key, get_latest_per_step
from assayline.operators.skew import prune_hot_groups
from assayline.operators.timeline import Timeline, estimate_from_neighbours
from assayline.operators.upsert import LayoutTransform
from assayline.settings import PANEL, PanelSettings
from assayline.sources.inputs import read_input

PANEL_KEY = ("country_id", "period")
RECORD_ORDER_COLUMNS = ("ingestion_timestamp", "record_id")
COUNTRY_MONTH_TIMELINE = Timeline(("country_id",), "month_no")


def has_valid_key() -> Column:
    """Return whether a row has a non-null country and a well-formed period."""
    return F.col("country_id").isNotNull() & is_period(F.col("period"))


def is_plausible(settings: PanelSettings = PANEL) -> Column:
    """Return whether ``production_bpd`` is within the range allowed by the Silver gate."""
    return F.col("production_bpd").between(settings.min_bpd, settings.max_bpd)


def with_production(records: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Add ``production_bpd``: the raw value converted to barrels per day, or null if it is not a finite number."""
    production_bpd = to_base_unit(
        finite_number(F.col("value")), F.col("unit"), settings.unit_factors
    )
    return records.withColumn("production_bpd", production_bpd)


def get_candidate_records(
    records: DataFrame, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Return records with a valid key, reducing skew ahead of a shuffle by country.

    Skewed countries are deduplicated to the latest record per month and combination of ``apart_by`` values.
    """
    keys = [*PANEL_KEY, *apart_by]
    pruned_df = prune_hot_groups(
        records,
        ["country_id"],
        lambda hot_df: get_latest_per_key(hot_df, keys, RECORD_ORDER_COLUMNS),
    )
    return pruned_df.filter(has_valid_key())


def get_latest_records(
    records: DataFrame, arrange: LayoutTransform | None = None
) -> DataFrame:
    """Return the latest record per valid key. A record with no numeric value counts too and retracts the prior value.

    ``arrange`` repartitions by country, replacing the session's default shuffle.
    """
    candidates_df = get_candidate_records(records)
    return get_latest_per_step(
        arrange(candidates_df) if arrange else candidates_df,
        ["country_id"],
        "period",
        RECORD_ORDER_COLUMNS,
    )


def build_panel(records: DataFrame, settings: PanelSettings = PANEL) -> DataFrame:
    """Return the latest records with ``production_bpd`` and ``month_no``, as input for reports and models."""
    typed_df = with_production(get_candidate_records(records), settings).withColumn(
        "month_no", month_number(F.col("period"))
    )
    return COUNTRY_MONTH_TIMELINE.newest(typed_df, RECORD_ORDER_COLUMNS)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from the Bronze production records in ``data_dir``."""
    return build_panel(read_input(spark, data_dir, "bronze_production"))


def with_fill(panel: DataFrame, fill_value: Column) -> DataFrame:
    """Add ``production_bpd_filled`` (the reported value, or ``fill_value`` if null) and ``is_interpolated``."""
    return panel.withColumn(
        "production_bpd_filled", F.coalesce("production_bpd", fill_value)
    ).withColumn(
        "is_interpolated",
        F.isnull("production_bpd") & F.isnotnull("production_bpd_filled"),
    )


def fill_gaps(
    panel: DataFrame,
    method: str = "midpoint",
    where: Column | None = None,
    timeline: Timeline = COUNTRY_MONTH_TIMELINE,
) -> DataFrame:
    """Impute missing production from the nearest non-null values, adding the ``with_fill`` columns.

    ``method`` is passed to ``estimate_from_neighbours``. If ``where`` is given, only matching rows are filled.
    """
    fill_value = estimate_from_neighbours(F.col("_neighbours"), method)
    neighbours_df = panel.withColumn(
        "_neighbours", timeline.neighbours("production_bpd")
    )
    return with_fill(
        neighbours_df, fill_value if where is None else F.when(where, fill_value)
    ).drop("_neighbours")
