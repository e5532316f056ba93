"""Train a classifier on analyst-labelled structural breaks to detect the months that start a new regime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import median_ignore_nulls
from assayline.operators.regression import fit_logistic
from assayline.plans.models.seasonality import MAX_INLIER_CHANGE, log_level
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, PANEL_KEY, read_panel
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize

# Window size for each level-shift feature, in rows on each side of the candidate break.
_SHIFT_WINDOW_SIZES = {"jump": 1, "short_shift": 3, "long_shift": 6}


def _with_level_shifts(levels: DataFrame) -> DataFrame:
    """Add the absolute difference in median log level between the N rows starting at each row and the N before it.

    Shifts are capped at twice ``MAX_INLIER_CHANGE``, since a larger shift is no stronger evidence of a break.
    """
    max_window_size = max(_SHIFT_WINDOW_SIZES.values())
    col_names = {
        offset: f"level_{offset + max_window_size}"
        for offset in range(-max_window_size, max_window_size)
    }

    def level_shift(size: int) -> Column:
        offset_ranges = range(-size, 0), range(size)
        before, after = (
            median_ignore_nulls(*[F.col(col_names[offset]) for offset in offsets])
            for offsets in offset_ranges
        )
        return F.least(
            F.zeroifnull(F.abs(after - before)), F.lit(2 * MAX_INLIER_CHANGE)
        )

    offset_cols = {
        name: COUNTRY_MONTH_TIMELINE.rows_back("level", -offset)
        for offset, name in col_names.items()
    }
    return levels.withColumns(offset_cols).withColumns(
        {name: level_shift(size) for name, size in _SHIFT_WINDOW_SIZES.items()}
    )


def score_breaks(
    panel: DataFrame, breaks: DataFrame, test_from: str = "2022-01"
) -> DataFrame:
    """Train a logistic regression on periods before ``test_from`` and score the rest where production is positive.

    A break is a persistent jump, unlike a unit error (a transient jump) or the months adjacent to a break
    (a shift without a jump). The ``previous_lasting_jump`` feature accounts for labels that are one month late.
    """
    labels = breaks.select(*PANEL_KEY).distinct().withColumn("is_noted", F.lit(True))
    features = [*_SHIFT_WINDOW_SIZES, "lasting_jump", "previous_lasting_jump"]
    examples = materialize(
        panel.filter(F.col("production_bpd") > 0)
        .withColumn("level", log_level(F.col("production_bpd")))
        .transform(_with_level_shifts)
        .withColumn("lasting_jump", F.least("jump", "short_shift"))
        .withColumn(
            "previous_lasting_jump",
            F.zeroifnull(COUNTRY_MONTH_TIMELINE.rows_back("lasting_jump")),
        )
        .join(labels, list(PANEL_KEY), "left")
        .select(*PANEL_KEY, F.isnotnull("is_noted").alias("is_noted"), *features)
    )
    is_test = F.col("period") >= test_from
    score = fit_logistic(examples.filter(~is_test), features, F.col("is_noted"))
    return examples.filter(is_test).select(*PANEL_KEY, "is_noted", score.alias("score"))


def break_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst-labelled breaks and score how likely each month from 2022 onwards is to start a new regime."""
    return score_breaks(
        read_panel(spark, data_dir), read_input(spark, data_dir, "structural_breaks")
    )
