"""Backfill historical downloads in monthly batches, resuming safely after any interruption."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assayline.functions.periods import (
    parse_month_number,
    date_to_month_number,
    to_utc_date,
    utc_period,
)
from assayline.plans.bronze.downloads import is_accepted, read_validated_downloads
from assayline.plans.bronze.load import DEFAULT_TARGET, get_latest_accepted_rates
from assayline.plans.bronze.tables import EXCHANGE_RATES
from assayline.sources.declarations import Declaration
from assayline.sources.scratch import materialize
from assayline.sources.tables import Warehouse

LEDGER = Declaration(
    comment="The finished batches of a backfill.",
    columns="""
        batch_month   STRING NOT NULL COMMENT 'Key: the UTC month in which the downloads were fetched',
        downloads     BIGINT NOT NULL COMMENT 'Accepted downloads in the batch',
        rows_inserted BIGINT NOT NULL COMMENT 'Keys that no earlier batch had',
        rows_updated  BIGINT NOT NULL COMMENT 'Its other keys, changed or not',
        table_rows    BIGINT NOT NULL COMMENT 'Rows in the table after the batch',
        checksum      BIGINT NOT NULL COMMENT 'A hash of the ids of its downloads'
    """,
    keys=("batch_month",),
)


class Backfill:
    """A single attempt to backfill validated downloads. The target table must have no other writers.

    Each batch is merged and then checkpointed in ``<target>_ledger``. If an attempt is interrupted in between, the
    next one repeats the merge, which is idempotent. The ledger entry is also the same, because insert counts are
    derived from the last recorded table size rather than from the merge result.

    A partially loaded month is reprocessed when new downloads arrive for it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        validated_df: DataFrame,
        target: str = DEFAULT_TARGET,
    ) -> None:
        self.table = warehouse.table(target, EXCHANGE_RATES)
        self.ledger = warehouse.table(f"{target}_ledger", LEDGER)
        self._accepted = validated_df.filter(is_accepted()).withColumn(
            "batch_month", utc_period(F.col("fetched_at"))
        )
        aggs = F.count("*").alias("downloads"), F.bit_xor(
            F.xxhash64("download_id")
        ).alias("checksum")
        self._offered = {
            row.batch_month: row
            for row in self._accepted.groupBy("batch_month").agg(*aggs).collect()
        }
        self._finished = {row.batch_month: row for row in self.ledger.read().collect()}

    def pending(self) -> list[str]:
        """Return the months whose accepted downloads do not match the ledger, oldest first.

        Raises ``ValueError`` if a pending month could overwrite newer rates: either it precedes the last completed
        month, or it is that month and its download count has not increased.
        """
        checksums = {month: entry.checksum for month, entry in self._finished.items()}
        months = sorted(
            month
            for month, batch in self._offered.items()
            if checksums.get(month) != batch.checksum
        )
        last_month = max(checksums, default="")
        if months and months[0] < last_month:
            raise ValueError(
                f"{months[0]} is older than a finished batch and would overwrite newer rates"
            )
        if (
            last_month in months
            and self._offered[last_month].downloads
            <= self._finished[last_month].downloads
        ):
            raise ValueError(
                f"{last_month} was loaded from other downloads; give those along with the new ones"
            )
        return months

    def merge(self, month: str) -> None:
        """Merge one month's accepted downloads into the target table."""
        self.table.merge_histories(
            get_latest_accepted_rates(
                self._accepted.filter(F.col("batch_month") == month)
            )
        )

    def record(self, month: str) -> None:
        """Checkpoint the just-merged batch in the ledger, identifying its keys by their ingestion month."""
        in_batch = date_to_month_number(
            to_utc_date(F.col("ingestion_timestamp"))
        ) == parse_month_number(month)
        table_rows, key_count = (
            self.table.read().agg(F.count("*"), F.count_if(in_batch)).first()
        )
        previous_row_counts = [
            entry.table_rows
            for entry in self._finished.values()
            if entry.batch_month < month
        ]
        inserted = table_rows - max(previous_row_counts, default=0)
        batch = self._offered[month]
        entry = Row(*LEDGER.schema.names)(
            month,
            batch.downloads,
            inserted,
            key_count - inserted,
            table_rows,
            batch.checksum,
        )
        other_entries = self.ledger.read().filter(F.col("batch_month") != month)
        self.ledger.overwrite(
            other_entries.union(LEDGER.row(self.ledger.spark, entry)).coalesce(1)
        )
        self._finished[month] = entry

    def run(self) -> DataFrame:
        """Load all pending batches and return the ledger."""
        for month in self.pending():
            self.merge(month)
            self.record(month)
        return self.ledger.read().drop("checksum")


def bronze_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by interrupting a backfill between a merge and its checkpoint, then resuming it."""
    warehouse = Warehouse.scratch(spark)
    validated_df = materialize(read_validated_downloads(spark, data_dir))
    interrupted_run = Backfill(warehouse, validated_df)
    if months := interrupted_run.pending():
        *completed_months, interrupted_month = months[: len(months) // 2 + 1]
        for month in completed_months:
            interrupted_run.merge(month)
            interrupted_run.record(month)
        interrupted_run.merge(interrupted_month)
    return Backfill(warehouse, validated_df).run()
