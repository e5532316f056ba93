"""Apply a batch of revisions to the panel and build the resulting change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.ordered import OrderedGroups
from assayline.operators.rows import get_latest_per_step
from assayline.operators.skew import broadcast_if_small
from assayline.operators.upsert import LayoutTransform
from assayline.plans.silver.panel import (
    PANEL_KEY,
    RECORD_ORDER_COLUMNS,
    get_candidate_records,
    has_valid_key,
    with_production,
)
from assayline.plans.silver.transform import with_silver_columns
from assayline.settings import PANEL, RUN_TIME, PanelSettings
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize

_COMPARED_COLUMNS = (
    "production_bpd",
    "production_bpd_filled",
    "mom_change_pct",
    "yoy_change_pct",
)


def _candidates(
    records: DataFrame, revisions: DataFrame, touched_only: bool
) -> DataFrame:
    """Apply ``get_candidate_records`` to the union of records and revisions, flagging revisions with ``in_batch``."""
    combined_df = records.withColumn("in_batch", F.lit(False)).unionByName(
        revisions.withColumn("in_batch", F.lit(True))
    )
    candidates_df = get_candidate_records(combined_df, apart_by=["in_batch"])
    if not touched_only:
        return candidates_df
    # Broadcast the country list if it is small, so unaffected countries are filtered out before the shuffle.
    affected_countries = materialize(
        revisions.filter(has_valid_key()).select("country_id").distinct()
    )
    return candidates_df.join(broadcast_if_small(affected_countries), "country_id")


def apply_revisions(
    records: DataFrame,
    revisions: DataFrame,
    touched_only: bool = False,
    arrange: LayoutTransform | None = None,
) -> DataFrame:
    """Return one record per valid key, giving revisions precedence regardless of timestamp.

    ``touched_only`` limits the result to countries that have a revision with a valid key. ``arrange`` repartitions
    by country, replacing the session's default shuffle.
    """
    candidates_df = _candidates(records, revisions, touched_only)
    order_columns = ["in_batch", *RECORD_ORDER_COLUMNS]
    return get_latest_per_step(
        arrange(candidates_df) if arrange else candidates_df,
        ["country_id"],
        "period",
        order_columns,
    )


def build_change_feed(
    records: DataFrame,
    revisions: DataFrame,
    settings: PanelSettings = PANEL,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the Silver rows inserted or updated by a batch of revisions.

    A row counts as updated if its reported value, filled value or percent changes differ by more than ``tolerance``.
    ``in_batch`` is false for rows that change indirectly. Each country's old and new histories are computed in the
    same task, so comparing them needs no join.
    """
    candidates_df = with_production(
        _candidates(records, revisions, touched_only=True), settings
    )
    states = F.when(F.col("in_batch"), F.lit(["new"])).otherwise(F.lit(["old", "new"]))
    exploded_df = candidates_df.repartition("country_id").withColumn(
        "state", F.explode(states)
    )
    latest_df = get_latest_per_step(
        exploded_df,
        ["country_id", "state"],
        "period",
        ["in_batch", *RECORD_ORDER_COLUMNS],
    )
    silver_df = with_silver_columns(
        OrderedGroups(latest_df, ["country_id", "state"], ["period"]),
        RUN_TIME,
        settings,
    )

    def build_state_aggregates(state: str) -> list[Column]:
        return [
            F.max(F.when(F.col("state") == state, F.col(name))).alias(f"{state}_{name}")
            for name in _COMPARED_COLUMNS
        ]

    def has_changed(name: str) -> Column:
        old = F.col(f"old_{name}")
        new = F.col(f"new_{name}")
        return ~old.eqNullSafe(new) & F.coalesce(
            F.abs(new - old) > tolerance, F.lit(True)
        )

    return (
        silver_df.groupBy(*PANEL_KEY)
        .agg(
            F.bool_or("in_batch").alias("in_batch"),
            F.bool_or(F.col("state") == "old").alias("existed"),
            *build_state_aggregates("old"),
            *build_state_aggregates("new"),
        )
        .filter(
            F.greatest(
                ~F.col("existed"), *[has_changed(name) for name in _COMPARED_COLUMNS]
            )
        )
        .select(
            "period",
            "country_id",
            F.when(F.col("existed"), "update").otherwise("insert").alias("change_type"),
            "in_batch",
            F.col("old_production_bpd_filled").alias("old_filled"),
            F.col("new_production_bpd_filled").alias("new_filled"),
            F.col("old_yoy_change_pct").alias("old_yoy_pct"),
            F.col("new_yoy_change_pct").alias("new_yoy_pct"),
        )
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver rows changed by a revision batch, including indirect changes to nearby months and the next year."""
    return build_change_feed(
        read_input(spark, data_dir, "bronze_production"),
        read_input(spark, data_dir, "production_revisions"),
    )
