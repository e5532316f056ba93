"""Synthetic production panels with known ground truth."""

import math
import random

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.silver.panel import build_panel
from tests.support import parse_utc, make_df

# Production values keyed by country and month number; None represents a record with a null value.
ProductionByCountry = dict[str, dict[int, float | None]]


def period(month_no: int) -> str:
    return f"{month_no // 12:04d}-{month_no % 12 + 1:02d}"


def make_records_df(spark: SparkSession, production: ProductionByCountry) -> DataFrame:
    observations = [
        (country, month, value)
        for country, series in production.items()
        for month, value in series.items()
    ]
    loaded_at = parse_utc("2026-07-01")
    rows = [
        (
            index,
            period(month),
            country,
            country,
            None if value is None else repr(value),
            "BPD",
            loaded_at,
            "desk",
        )
        for index, (country, month, value) in enumerate(observations)
    ]
    return make_df(spark, rows, "bronze_production")


def make_panel_df(spark: SparkSession, production: ProductionByCountry) -> DataFrame:
    return build_panel(make_records_df(spark, production))


def make_breaks_df(
    spark: SparkSession, breaks: list[tuple[str | None, str | None]]
) -> DataFrame:
    return make_df(
        spark,
        [(index, *event, "EVENT", None) for index, event in enumerate(breaks)],
        "structural_breaks",
    )


def make_seasonal_production(
    n_countries: int, months: range, seed: int = 1
) -> ProductionByCountry:
    """Generate country series of widely varying scale, each with one of four seasonal patterns and 1% noise."""
    rng, production = random.Random(seed), {}
    for index in range(n_countries):
        scale = 10 ** rng.uniform(3, 6)
        production[f"C{index}"] = {
            month: scale
            * math.exp(
                0.05 * math.cos((month - 3 * index - 0.7) * math.pi / 6)
                + rng.gauss(0, 0.01)
            )
            for month in months
        }
    return production


def make_valid_production() -> ProductionByCountry:
    """Generate production data that passes all Silver data quality checks."""
    months = range(2016 * 12, 2026 * 12 + 6)
    return {
        country: {month: 1000.0 + month % 7 for month in months}
        for country in ("VEN", "BRA", "COL")
    }


def make_edge_case_production(months: range) -> ProductionByCountry:
    """Generate edge-case series that every model must handle."""
    return {
        "SINGLE": {months[-1]: 5.0},
        "BLANK": dict.fromkeys(months),
        "DRY": {month: None if month % 7 == 0 else 0.0 for month in months},
        "NEGATIVE": {month: None if month % 7 == 0 else -4.0 for month in months},
        "FLAT": dict.fromkeys(months, 0.1),
        "SPARSE": {month: 100.0 + month % 5 for month in months[::5]},
        "SLIPPING": {month: 7000.0 if month % 9 == 0 else 7.0 for month in months},
        "SPLIT": {months[-2]: 1.0, months[-1]: 1e6},
    }


def make_dirty_production(seed: int = 3) -> ProductionByCountry:
    """Generate series with level shifts, unit and sign errors, zeros, nulls and missing months."""
    rng = random.Random(seed)
    months = range(2015 * 12, 2022 * 12)
    production = make_edge_case_production(months)
    for index in range(25):
        level, series = 10 ** rng.uniform(2, 7), {}
        for month in months[rng.randrange(80) :]:
            level *= rng.choice([1] * 25 + [0.6, 0.8, 1.5])
            if rng.random() < 0.93:
                clean_value = level * rng.uniform(0.97, 1.03)
                series[month] = rng.choice(
                    [clean_value] * 30 + [None, 0.0, -level, level * 1000]
                )
        production[f"R{index}"] = series
    return production
