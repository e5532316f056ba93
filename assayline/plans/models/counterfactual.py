"""Estimate what a country would have produced without a labelled break, using a synthetic control.

Fitting a weight for every other country at every break would require a cross join. Instead, unaffected countries
are grouped into donor pools by seasonal peak, each pool is chain-linked into one index, and pool weights are fitted
on the pre-break months. Every unaffected country contributes, and the cost scales linearly with the panel.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.functions.periods import format_period
from assayline.operators.histories import map_histories
from assayline.operators.timeline import Timeline
from assayline.plans.models.seasonality import (
    log_level,
    peak_sector,
    with_fourier_amplitudes,
)
from assayline.plans.production.regimes import get_valid_breaks
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, read_panel
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize

_NUM_DONOR_POOLS = 8
_MIN_FIT_MONTHS = 6
# Log levels further than this from the pre-break median are outliers and are excluded from the fit.
_OUTLIER_THRESHOLD = 0.3
# Spreads the weight over pools that fit about equally well.
_RIDGE_PENALTY = 1e-3


def fit_pool_weights(target: np.ndarray, pools: np.ndarray) -> np.ndarray:
    """Fit non-negative weights that sum to 1 so the columns of ``pools`` best track ``target``, up to an offset."""
    residuals = pools - target[:, None]
    residuals -= residuals.mean(axis=0)
    gram_matrix = residuals.T @ residuals + _RIDGE_PENALTY * np.eye(pools.shape[1])
    is_active = np.ones(pools.shape[1], dtype=bool)
    while True:
        weights = np.zeros(len(is_active))
        weights[is_active] = np.linalg.solve(
            gram_matrix[np.ix_(is_active, is_active)], np.ones(is_active.sum())
        )
        if weights.min() >= 0:
            return weights / weights.sum()
        is_active[weights.argmin()] = False


def synthetic_paths(
    months: np.ndarray,
    is_break: np.ndarray,
    figures: np.ndarray,
    *indices: np.ndarray,
    before: int,
    after: int,
) -> Iterator[tuple]:
    """Yield counterfactual estimates for one country's breaks. Each break's window is bounded by adjacent breaks."""
    pools = np.column_stack(indices)
    break_months = months[is_break].tolist()
    levels = np.log(figures, out=np.full(len(figures), np.nan), where=figures > 0)
    for previous_break, break_month, next_break in zip(
        [-np.inf, *break_months], break_months, [*break_months[1:], np.inf]
    ):
        fit_mask = (
            (months >= max(break_month - before, previous_break))
            & (months < break_month)
            & np.isfinite(levels)
        )
        if fit_mask.any():
            fit_mask &= (
                np.abs(levels - np.median(levels[fit_mask])) <= _OUTLIER_THRESHOLD
            )
        predict_mask = (months >= break_month) & (
            months < min(break_month + after, next_break)
        )
        pool_mask = ~np.isnan(pools[fit_mask | predict_mask]).any(axis=0)
        observed = zip(months[predict_mask].tolist(), figures[predict_mask].tolist())
        if fit_mask.sum() < _MIN_FIT_MONTHS or not pool_mask.any():
            yield from (
                (break_month, month, actual, None, None) for month, actual in observed
            )
            continue
        synthetic_index = pools[:, pool_mask] @ fit_pool_weights(
            levels[fit_mask], pools[np.ix_(fit_mask, pool_mask)]
        )
        offsets = (levels - synthetic_index)[fit_mask]
        estimates, fit_error = (
            np.exp(synthetic_index[predict_mask] + offsets[-12:].mean()).tolist(),
            100 * offsets.std(),
        )
        yield from (
            (break_month, month, actual, estimate, fit_error)
            for (month, actual), estimate in zip(observed, estimates)
        )


def _build_flagged_histories(
    panel: DataFrame, breaks: DataFrame, before: int, after: int
) -> DataFrame:
    """Return each country's panel and break months with its donor ``pool``, flagging months near its own breaks."""
    key = ["country_id", "month_no"]
    break_flags = (
        get_valid_breaks(breaks)
        .select(*key)
        .distinct()
        .withColumn("is_break", F.lit(True))
    )
    levels = (
        panel.select(*key, "production_bpd")
        .unionByName(break_flags, allowMissingColumns=True)
        .repartition("country_id")
        .groupBy(key)
        .agg(
            F.max("production_bpd").alias("production_bpd"),
            (F.count("is_break") > 0).alias("is_break"),
        )
        .withColumn("level", log_level(F.col("production_bpd")))
    )
    return with_fourier_amplitudes(
        levels, COUNTRY_MONTH_TIMELINE, COUNTRY_MONTH_TIMELINE.whole
    ).select(
        *[*key, "production_bpd", "is_break", "change"],
        peak_sector(_NUM_DONOR_POOLS).alias("pool"),
        F.bool_or("is_break")
        .over(COUNTRY_MONTH_TIMELINE.steps(-after, before))
        .alias("is_affected"),
    )


def _compute_pool_indices(donors: DataFrame) -> DataFrame:
    """Return one row per month with a log index column for each donor pool."""
    return (
        donors.filter(F.isnotnull("change"))
        .groupBy("pool", "month_no")
        .agg(F.avg("change").alias("change"))
        .withColumn(
            "index", F.sum("change").over(Timeline(("pool",), "month_no").ordered)
        )
        .groupBy("month_no")
        .agg(
            *[
                F.max(F.when(F.col("pool") == pool, F.col("index"))).alias(
                    f"pool_{pool}"
                )
                for pool in range(_NUM_DONOR_POOLS)
            ]
        )
    )


def estimate_counterfactuals(
    panel: DataFrame, breaks: DataFrame, before: int = 24, after: int = 12
) -> DataFrame:
    """Return monthly actual production, counterfactual production and effect, starting at each labelled break.

    ``fit_error_pct`` measures how closely the synthetic control tracked the country before the break. The estimate
    is null if there is too little pre-break history or no donor pool is available.
    """
    histories = materialize(_build_flagged_histories(panel, breaks, before, after))
    indices = _compute_pool_indices(histories.filter(~F.col("is_affected")))
    # The indices are safe to broadcast: one row per month, regardless of the number of countries.
    counterfactuals = map_histories(
        histories.filter("is_affected").join(F.broadcast(indices), "month_no", "left"),
        COUNTRY_MONTH_TIMELINE,
        ["month_no", "is_break", "production_bpd", *indices.columns[1:]],
        synthetic_paths,
        "start int, month_no int, production_bpd double, counterfactual_bpd double, fit_error_pct double",
        before=before,
        after=after,
    )
    production = F.when(~F.isnan("production_bpd"), F.col("production_bpd"))
    return counterfactuals.select(
        "country_id",
        format_period(F.col("start")).alias("break_period"),
        format_period(F.col("month_no")).alias("period"),
        production.alias("production_bpd"),
        "counterfactual_bpd",
        percent_change(production, F.col("counterfactual_bpd")).alias("effect_pct"),
        "fit_error_pct",
    )


def break_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what a country would have produced without a break, using unaffected countries as donors."""
    return estimate_counterfactuals(
        read_panel(spark, data_dir), read_input(spark, data_dir, "structural_breaks")
    )
