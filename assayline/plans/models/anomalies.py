"""Score new exchange rates for anomalies against the historical volatility of their series.

The Bronze range check accepts a 10x error in a stable currency and rejects years of genuine devaluation. Here each
rate's change is normalised by its series' daily volatility, estimated from the rates of earlier dates.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.functions.measures import median_ignore_nulls
from assayline.functions.periods import weekdays_between
from assayline.operators.skew import join_salted
from assayline.plans.bronze.tables import RATE_KEY
from assayline.plans.rates.feed import SERIES_DAY_TIMELINE, read_rates
from assayline.sources.inputs import read_input
from assayline.sources.scratch import materialize

# The built-in query treats rates received at or after this timestamp as new.
NEW_SINCE = datetime(2026, 6, 1, tzinfo=UTC)

# Converts the geometric mean of absolute changes (robust to outliers) to a standard deviation, assuming normality.
_MEAN_TO_DEVIATION = 1.887
# Weight of the peer volatility prior, as an equivalent number of the series' own observations.
_PEER_WEIGHT = 10
# Fallback volatility when neither the series nor any of its peers has ever changed.
_DEFAULT_VOLATILITY = 0.005


def _with_change_stats(rates: DataFrame) -> DataFrame:
    """Return each rate with its scaled log change (``move``) and the count and volatility of prior changes."""
    rate, rate_date, previous_rate, recent_median = map(
        F.col, ["valor_cambio", "data_referencia", "rate_1", "recent"]
    )

    def change_from(base: Column) -> Column:
        return F.abs(F.log(rate) - F.log(base)) / F.sqrt("weekdays")

    lag_cols = {
        f"rate_{lag}": SERIES_DAY_TIMELINE.rows_back("valor_cambio", lag)
        for lag in (1, 2, 3)
    }
    lag_cols["day_after_previous"] = F.date_add(
        SERIES_DAY_TIMELINE.rows_back("data_referencia"), 1
    )
    derived_cols = {
        "recent": median_ignore_nulls(*[F.col(f"rate_{lag}") for lag in (1, 2, 3)]),
        "weekdays": F.greatest(
            weekdays_between(F.col("day_after_previous"), rate_date), F.lit(1)
        ),
    }
    # Ignore unchanged rates (market closures, currency pegs), which carry no information about the size of a change.
    log_abs_change = F.log(F.nullifzero(change_from(previous_rate)))
    # Use the closer baseline: the recent median after an outlier, or the previous rate after a level shift.
    expected_rate = F.when(
        change_from(recent_median) < change_from(previous_rate), recent_median
    ).otherwise(previous_rate)
    history_window = SERIES_DAY_TIMELINE.ordered.rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        rates.withColumns(lag_cols)
        .withColumns(derived_cols)
        .withColumn("log_move", log_abs_change)
        .select(
            *[*RATE_KEY, rate, "received_at", "log_move"],
            expected_rate.alias("expected_rate"),
            change_from(expected_rate).alias("move"),
            F.count("log_move").over(history_window).alias("moves_learned"),
            (F.exp(F.avg("log_move").over(history_window)) * _MEAN_TO_DEVIATION).alias(
                "own_move"
            ),
        )
    )


def score_rates(
    rates: DataFrame, catalog: DataFrame, new_since: datetime, threshold: float = 6
) -> DataFrame:
    """Score each rate by its volatility-scaled distance from ``expected_rate``. A series' first rate scores 0.

    ``is_new`` flags rates received at or after ``new_since``, regardless of reference date. For a series with little
    history, volatility is shrunk towards that of its trust tier, which is estimated without the new rates.
    """
    flagged_rates = _with_change_stats(rates).withColumn(
        "is_new", F.col("received_at") >= new_since
    )
    tiers = catalog.select("series_id", "trust_tier")
    quotes = materialize(
        flagged_rates.join(tiers, "series_id", "left").fillna("", "trust_tier")
    )
    tier_volatility = (
        F.exp(F.avg(F.when(~F.col("is_new"), F.col("log_move")))) * _MEAN_TO_DEVIATION
    )
    tier_stats = materialize(
        quotes.groupBy("trust_tier").agg(
            F.nvl(tier_volatility, F.lit(_DEFAULT_VOLATILITY)).alias("peer_move")
        )
    )
    weighted_volatility = F.zeroifnull(F.col("own_move") * F.col("moves_learned"))
    volatility = (weighted_volatility + F.col("peer_move") * _PEER_WEIGHT) / (
        F.col("moves_learned") + _PEER_WEIGHT
    )
    score = F.zeroifnull(F.col("move") / volatility)
    return join_salted(quotes, tier_stats, "trust_tier", "inner").select(
        *[*RATE_KEY, "valor_cambio", "is_new", "expected_rate", "moves_learned"],
        (volatility * 100).alias("usual_move_pct"),
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def rate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rate against its series' history instead of a fixed range check, and flag new rates."""
    return score_rates(
        read_rates(spark, data_dir),
        read_input(spark, data_dir, "series_catalog"),
        NEW_SINCE,
    )
