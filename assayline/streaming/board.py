"""Maintain a live rate board with the latest two rates for each series.

A date that drops out of a series' latest two can never re-enter them. The board stores the feed line behind each
rate, so no other state is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.functions.measures import percent_change
from assayline.operators.rows import get_latest_per_step
from assayline.plans.rates.feed import LINE_ORDER_COLUMNS, get_candidate_lines
from assayline.sources.declarations import Declaration
from assayline.sources.tables import Warehouse
from assayline.streaming.jobs import StreamJob, make_foreach_batch_writer

_LINE_COLUMNS = ("data_referencia", *LINE_ORDER_COLUMNS, "valor_cambio")

RATE_BOARD = Declaration(
    comment="The latest rate of each series and its change.",
    columns="""
        series_id       STRING NOT NULL COMMENT 'Merge key: the series',
        data_referencia DATE   NOT NULL COMMENT 'Its greatest date with a rate',
        valor_cambio    DOUBLE NOT NULL COMMENT 'The rate of that date',
        previous_date   DATE            COMMENT 'Its second greatest date',
        previous_value  DOUBLE          COMMENT 'The rate of that date',
        change_pct      DOUBLE          COMMENT 'The percent change between the two',
        lines ARRAY<STRUCT<data_referencia: DATE, received_at: TIMESTAMP, line_id: BIGINT, valor_cambio: DOUBLE>>
                               NOT NULL COMMENT 'The feed lines behind the two rates, the later date first'
    """,
    keys=("series_id",),
    bucket_by="series_id",
)


def compute_board_updates(board: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the updated board rows for the series in a micro-batch."""
    affected = board.join(
        batch.select("series_id").distinct(), "series_id", "left_semi"
    )
    existing = affected.select("series_id", F.inline("lines"))
    # Spark applies the rank limit within each task, so few lines are shuffled.
    rank = F.dense_rank().over(
        Window.partitionBy("series_id").orderBy(F.desc("data_referencia"))
    )
    ranked = existing.union(
        get_candidate_lines(batch).select("series_id", *_LINE_COLUMNS)
    ).withColumn("place", rank)
    latest_two = get_latest_per_step(
        ranked.filter(F.col("place") <= 2),
        ["series_id"],
        "data_referencia",
        LINE_ORDER_COLUMNS,
    )

    def get_line_field(index: int, name: str) -> Column:
        return F.get("lines", index)[name]

    return (
        latest_two.groupBy("series_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_LINE_COLUMNS)), asc=False).alias(
                "lines"
            )
        )
        .select(
            "series_id",
            get_line_field(0, "data_referencia").alias("data_referencia"),
            get_line_field(0, "valor_cambio").alias("valor_cambio"),
            get_line_field(1, "data_referencia").alias("previous_date"),
            get_line_field(1, "valor_cambio").alias("previous_value"),
            percent_change(
                get_line_field(0, "valor_cambio"), get_line_field(1, "valor_cambio")
            ).alias("change_pct"),
            "lines",
        )
    )


def rate_board(warehouse: Warehouse, target: str = "rate_board") -> StreamJob:
    """Build a job that upserts each micro-batch into the rate board."""
    board = warehouse.table(target, RATE_BOARD)

    def process_batch(batch: DataFrame) -> None:
        board.merge_histories(
            compute_board_updates(board.read_buckets_of(batch), batch)
        )

    return StreamJob("rate_feed", board, make_foreach_batch_writer(process_batch))


def stream_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' latest rate and percent change, upserting on ``series_id``."""
    return rate_board(Warehouse.scratch(spark)).replay(data_dir).drop("lines")
