"""Production unit conversion using a lookup table, and detection of values reported in the wrong unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.measures import array_median
from assayline.functions.text import finite_number
from assayline.operators.rows import with_columns_no_pushdown
from assayline.operators.skew import join_salted
from assayline.plans.silver.panel import COUNTRY_MONTH_TIMELINE, PANEL_KEY, read_panel
from assayline.sources.inputs import read_input


def convert_units(records: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Convert each distinct record to barrels per day. Unknown units are flagged and treated as barrels per day."""
    production_bpd = F.col("figure") * F.coalesce("bpd_factor", F.lit(1.0))
    parsed_records = records.select(
        "record_id", "unit", finite_number(F.col("value")).alias("figure")
    ).distinct()
    return join_salted(parsed_records, unit_factors, "unit", "left").select(
        "record_id",
        "unit",
        F.isnotnull("bpd_factor").alias("unit_known"),
        production_bpd.alias("production_bpd"),
        (production_bpd / 1000).alias("production_tbpd"),
    )


def detect_unit_errors(
    panel: DataFrame,
    window_radius: int = 6,
    min_neighbours: int = 3,
    min_ratio: float = 100,
) -> DataFrame:
    """Find positive values that differ from their local median by a factor of at least ``min_ratio``.

    The median covers the other positive values within ``window_radius`` months on either side. The suggested
    correction assumes that barrels and thousands of barrels were confused.
    """
    production = F.col("production_bpd")
    median = F.col("local_median")
    preceding, following = (
        F.collect_list(production).over(COUNTRY_MONTH_TIMELINE.steps(*bounds))
        for bounds in [(-window_radius, -1), (1, window_radius)]
    )
    with_neighbours = panel.filter(production > 0).withColumn(
        "nearby", F.concat(preceding, following)
    )
    too_large = production >= median * min_ratio
    return (
        with_columns_no_pushdown(
            with_neighbours.filter(F.size("nearby") >= min_neighbours),
            local_median=array_median(F.col("nearby")),
        )
        .filter(too_large | (production <= median / min_ratio))
        .select(
            *PANEL_KEY,
            production,
            median,
            F.when(too_large, "too_large").otherwise("too_small").alias("direction"),
            F.when(too_large, production / 1000)
            .otherwise(production * 1000)
            .alias("suggested_bpd"),
        )
    )


def unit_conversion_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise production to barrels per day using the conversion factor table, and flag unknown units."""
    return convert_units(
        read_input(spark, data_dir, "bronze_production"),
        read_input(spark, data_dir, "unit_factors"),
    )


def unit_slip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months reported in the wrong unit, most of which pass the fixed range check."""
    return detect_unit_errors(read_panel(spark, data_dir))
