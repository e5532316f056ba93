"""Model-based imputation of null monthly production values.

Each country's series is seasonally adjusted, smoothed with a rolling median and linearly interpolated across gaps.
A regression then fits corrections for seasonality, the unsmoothed neighbours and the interpolation slope. It is
trained on synthetic gaps, created by masking observed values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import clamp, finite_exp, array_median
from assayline.functions.periods import period_month, period_year
from assayline.operators.regression import fit_linear
from assayline.operators.timeline import Timeline, estimate_from_neighbours
from assayline.plans.models.seasonality import (
    MAX_INLIER_CHANGE,
    null_if_outlier,
    log_level,
    season,
    with_fourier_amplitudes,
)
from assayline.plans.silver.panel import PANEL_KEY, read_panel
from assayline.sources.scratch import materialize

# Each country's series appears twice: one copy for training and one for imputation.
_VIEW_TIMELINE = Timeline(("country_id", "is_practice"), "month_no")
_MAX_SYNTHETIC_GAP_MONTHS = 6


def is_default_holdout_month() -> Column:
    """Flag the default holdout months: April to September of years divisible by 3."""
    period = F.col("period")
    return (period_year(period) % 3 == 0) & period_month(period).between(4, 9)


def _in_synthetic_gap() -> Column:
    """Flag one run of consecutive months per country and 24-month block, with a hash-based start and length."""
    month_no = F.col("month_no")

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64("country_id", F.floor(month_no / 24), F.lit(salt)),
            F.lit(num_buckets),
        )

    start = hash_bucket("start", 24 - _MAX_SYNTHETIC_GAP_MONTHS)
    return (month_no % 24).between(
        start, start + hash_bucket("length", _MAX_SYNTHETIC_GAP_MONTHS)
    )


def _build_gap_features(masked_panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the interior gaps in ``visible`` with a ``base`` estimate and features, plus the feature names."""
    neighbour_cols = {
        f"around_{name}": _VIEW_TIMELINE.neighbours(name)
        for name in ("visible", "level", "adjusted", "steadied")
    }
    visible, level, adjusted, smoothed = map(F.col, neighbour_cols)
    smoothed_interp = estimate_from_neighbours(smoothed, "linear")
    unsmoothed_interp = estimate_from_neighbours(adjusted, "linear")
    features = {
        "seasonal_bulge": F.col("season")
        - (estimate_from_neighbours(level, "linear") - unsmoothed_interp),
        "neighbour_noise": null_if_outlier(unsmoothed_interp - smoothed_interp),
        "off_centre": clamp(
            estimate_from_neighbours(smoothed, "midpoint") - smoothed_interp,
            MAX_INLIER_CHANGE,
        ),
    }
    estimates = {
        "midpoint_bpd": estimate_from_neighbours(visible, "midpoint"),
        "base": smoothed_interp + F.col("season"),
    }
    gaps = (
        with_fourier_amplitudes(
            masked_panel.withColumn("level", log_level(F.col("visible"))),
            _VIEW_TIMELINE,
            _VIEW_TIMELINE.whole,
        )
        .withColumn("season", season(F.col("month_no")))
        .withColumn("adjusted", F.col("level") - F.col("season"))
        .withColumn(
            "nearby", F.collect_list("adjusted").over(_VIEW_TIMELINE.steps(-3, 3))
        )
        .withColumn(
            "steadied", F.when(F.isnotnull("adjusted"), array_median(F.col("nearby")))
        )
        .withColumns(neighbour_cols)
        .withColumns(
            estimates
            | {name: F.zeroifnull(feature) for name, feature in features.items()}
        )
        .filter(F.isnull("visible") & F.isnotnull("midpoint_bpd"))
        .select(*masked_panel.columns, *estimates, *features)
    )
    return gaps, list(features)


def fill_with_model(
    panel: DataFrame, holdout_condition: Column | None = None
) -> DataFrame:
    """Impute each null month between two observed values, returning the model estimate and the midpoint baseline.

    Positive values matching ``holdout_condition`` are masked for both methods and imputed too, to measure the error.
    """
    production = F.col("production_bpd")
    is_holdout = F.col("is_hidden")
    is_training = F.col("is_practice")
    holdout_mask = (
        F.lit(False)
        if holdout_condition is None
        else F.coalesce(holdout_condition & (production > 0), F.lit(False))
    )
    masked_panel = (
        panel.select(
            *PANEL_KEY, "month_no", production, holdout_mask.alias("is_hidden")
        )
        .repartition("country_id")
        .withColumn("is_practice", F.explode(F.lit([False, True])))
        .withColumn(
            "visible",
            F.when(~is_holdout & ~(is_training & _in_synthetic_gap()), production),
        )
    )
    gaps, features = _build_gap_features(masked_panel)
    gaps = materialize(gaps)

    residual = null_if_outlier(log_level(production) - F.col("base"))
    correction = fit_linear(
        gaps.filter(is_training & ~is_holdout & residual.isNotNull()),
        features,
        residual,
    )
    # The log is undefined for zero production, so fall back to the midpoint estimate.
    midpoint = F.col("midpoint_bpd")
    prediction = F.when(
        midpoint > 0,
        finite_exp(F.coalesce(F.col("base") + correction, F.log(midpoint))),
    ).otherwise(0.0)
    return gaps.filter(~is_training).select(
        *PANEL_KEY,
        is_holdout,
        production.alias("actual_bpd"),
        midpoint,
        prediction.alias("estimate_bpd"),
    )


def learned_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps with a trained model and compare it with the midpoint baseline on holdout months."""
    return fill_with_model(read_panel(spark, data_dir), is_default_holdout_month())
