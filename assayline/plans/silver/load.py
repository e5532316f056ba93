"""The panel job: transform Bronze records, write them to Silver and promote the table if it passes the gate."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assayline.operators.quality import GateError, Tally
from assayline.plans.silver.gate import (
    explain,
    compute_gate_details,
    evaluate_panel_gate_with_details,
    require_preconditions,
)
from assayline.plans.silver.panel import PANEL_KEY, get_latest_records, has_valid_key
from assayline.plans.silver.revisions import apply_revisions
from assayline.plans.silver.tables import PANEL_GATE_RESULTS, SILVER_PRODUCTION
from assayline.plans.silver.transform import build_silver_rows
from assayline.settings import PANEL, PREVIOUS_RUN_TIME, RUN_TIME, PanelSettings
from assayline.sources.catalog import CatalogTable, IncompatibleTableError
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import Source, read_input, register_input, resolve_source
from assayline.sources.scratch import staged
from assayline.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

DEFAULT_TARGET = "production_monthly"


class DuplicateKeysError(ValueError):
    """Raised when the target table has duplicate keys. A merge would keep them, so a rebuild is required."""


@dataclass(frozen=True)
class PanelJobResult:
    """Result of a panel job run: the target table, quality check results and gate diagnostics."""

    table: Table | CatalogTable
    gate: DataFrame
    details: Row

    @property
    def approved_view(self) -> str:
        """Name of the view over the last approved snapshot. The view does not exist until the gate first passes."""
        return f"{self.table.name}_approved"

    @cached_property
    def tally(self) -> Tally:
        """Summary of how many checks ran and which failed."""
        return Tally.of(self.gate)

    @property
    def is_promoted(self) -> bool:
        """Whether this run's table was promoted to downstream readers."""
        return self.details.has_anchor and not self.details.failed_checks

    @property
    def error(self) -> GateError | None:
        """Error listing the failed checks, regimes found and missing, and any suggested fix, or None if promoted."""
        if self.is_promoted:
            return None
        return GateError(
            self.table.name,
            self.details.failed_checks or ["has_anchor"],
            explain(self.details),
        )

    def enforce(self) -> None:
        """Raise ``error`` if the table was not promoted."""
        if error := self.error:
            raise error


class SilverPanel:
    """Load, validate and promote the Silver table ``target``.

    An existing catalog table with that name is reused and left unmodified until the first write; otherwise a new
    table is created. Gate results are stored in ``<target>_gate``. Downstream layers should read the
    ``<target>_approved`` view, which exposes the last snapshot that passed the gate.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target: str = DEFAULT_TARGET,
        settings: PanelSettings = PANEL,
    ) -> None:
        self.table = warehouse.target(target, SILVER_PRODUCTION)
        self._warehouse = warehouse
        self._settings = settings

    def load_all(self, records: DataFrame, run_time: str) -> None:
        """Write one row per record, including duplicates, replacing existing rows with the same keys.

        A table that does not support the merge is recreated. The old table is renamed, with its data intact, after
        the new rows are written.
        """
        silver_df = build_silver_rows(records, run_time, self._settings)
        if isinstance(self.table, Table):
            self.table.replace_keys(silver_df)
            return
        with staged(silver_df) as staged_df:
            try:
                self.table.merge(staged_df)
            except IncompatibleTableError:
                self.table = self._warehouse.replace(
                    self.table.name, SILVER_PRODUCTION, staged_df
                )

    def merge_current(
        self, records: DataFrame, run_time: str, revisions: DataFrame | None = None
    ) -> None:
        """Upsert one row per valid key. Handles both initial and incremental loads.

        If given, ``revisions`` override records with the same keys, and an existing table is recomputed only for the
        affected countries. Their full history is recomputed, because one month affects neighbouring gap fills and
        later period-over-period changes.
        """
        incoming_df = (records if revisions is None else revisions).filter(
            has_valid_key()
        )
        shuffle = self.table.history_shuffle(records, incoming_df)
        if revisions is None:
            latest_df = get_latest_records(records, shuffle)
        else:
            latest_df = apply_revisions(
                records, revisions, touched_only=not self.table.is_new, arrange=shuffle
            )
        self.table.merge_histories(
            build_silver_rows(latest_df, run_time, self._settings, one_per_key=True),
            shuffle,
        )

    def replace_all(self, latest_df: DataFrame, run_time: str) -> None:
        """Overwrite the table with rows built from ``latest_df``, whose keys must be valid and unique."""
        silver_df = build_silver_rows(
            latest_df, run_time, self._settings, one_per_key=True
        )
        self.table = self._warehouse.replace(
            self.table.name, SILVER_PRODUCTION, silver_df
        )

    def replace_countries(
        self, countries: DataFrame, latest_df: DataFrame, run_time: str
    ) -> None:
        """Like ``replace_all``, but only for ``countries``. A listed country with no records is deleted.

        The table must have been created by the warehouse.
        """
        self.table = self._warehouse.table(self.table.name, SILVER_PRODUCTION)
        self.table.replace_histories(
            countries,
            build_silver_rows(latest_df, run_time, self._settings, one_per_key=True),
        )

    def has_repeated_keys(self) -> bool:
        """Return whether the table contains duplicate keys."""
        return (
            not self.table.read()
            .groupBy(*PANEL_KEY)
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        )

    def rebuild(self, records: DataFrame, run_time: str, replace: bool = False) -> None:
        """Rebuild the table with one row per valid key, overwriting it only if ``replace`` is set.

        Otherwise merge the rows, or raise ``DuplicateKeysError`` if the table has duplicates that a merge would keep.
        """
        if self.has_repeated_keys():
            if not replace:
                raise DuplicateKeysError(
                    f"{self.table.name} has repeated keys; rebuild it with replace=True"
                )
            log.warning("%s has repeated keys and is being replaced", self.table.name)
        if replace:
            self.replace_all(get_latest_records(records), run_time)
        else:
            self.merge_current(records, run_time)

    def gate(self) -> PanelJobResult:
        """Validate the table and promote it if it passes and has the anchor country. Its rows are kept either way."""
        silver_df = self.table.read()
        results_table = self._warehouse.table(
            f"{self.table.name}_gate", PANEL_GATE_RESULTS
        )
        results_df, details = evaluate_panel_gate_with_details(
            silver_df, self._settings
        )
        results_table.overwrite(results_df)
        result = PanelJobResult(self.table, results_table.read(), details)
        if not result.is_promoted:
            log.warning("not promoted: %s", result.error)
        elif isinstance(self.table, Table):
            self.table.pin(result.approved_view)
        else:
            # A table created outside the warehouse has no snapshots for a view to reference, so copy its rows.
            declaration = Declaration(
                "The last approved Silver rows.", silver_df.schema.toDDL()
            )
            self._warehouse.table(result.approved_view, declaration).overwrite(
                silver_df
            )
        return result


def run_panel_job(
    warehouse: Warehouse,
    source: Source,
    run_time: str,
    target: str = DEFAULT_TARGET,
    settings: PanelSettings = PANEL,
    one_per_key: bool = False,
    revisions: Source | None = None,
) -> PanelJobResult:
    """Load the panel and run the quality gate.

    Loads every record by default, or only the latest per valid key if ``one_per_key`` or ``revisions`` is set.
    Raises ``PreconditionError`` before any write if the source has no records for the anchor country.
    """
    records = resolve_source(warehouse.spark, source)
    require_preconditions(records, settings)
    silver = SilverPanel(warehouse, target, settings)
    if revisions is not None:
        silver.merge_current(
            records, run_time, resolve_source(warehouse.spark, revisions)
        )
    elif one_per_key:
        silver.merge_current(records, run_time)
    else:
        silver.load_all(records, run_time)
    return silver.gate()


def build_anchor_report(
    silver_df: DataFrame, settings: PanelSettings = PANEL
) -> DataFrame:
    """Report the anchor country's mean filled production and interpolation counts per regime and overall (``all``)."""
    interpolated_count = F.count_if("is_interpolated")
    return (
        silver_df.filter(F.col("country_id") == settings.anchor)
        .rollup("structural_break_flag")
        .agg(
            F.avg("production_bpd_filled").alias("media_bpd"),
            F.count("period").alias("meses"),
            interpolated_count.alias("interpolated"),
            (100 * interpolated_count / F.count("*")).alias("interpolated_pct"),
        )
        .fillna("all", "structural_break_flag")
        .orderBy("structural_break_flag")
    )


def silver_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full panel job: validate Bronze, transform every record, write Silver and run the quality gate."""
    source = register_input(spark, data_dir, "bronze_production")
    return run_panel_job(Warehouse.scratch(spark), source, RUN_TIME).table.read()


def silver_production_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the twelve checks that determine whether the Silver table can be promoted."""
    silver = SilverPanel(Warehouse.scratch(spark))
    silver.load_all(read_input(spark, data_dir, "bronze_production"), RUN_TIME)
    return silver.gate().gate


def silver_gate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver gate diagnostics (failed checks, regimes and duplicate keys), overall and per country."""
    silver = SilverPanel(Warehouse.scratch(spark))
    silver.load_all(read_input(spark, data_dir, "bronze_production"), RUN_TIME)
    return compute_gate_details(silver.table.read())


def silver_anchor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel job's summary report: anchor country rows by regime, with interpolation counts."""
    silver = SilverPanel(Warehouse.scratch(spark))
    silver.load_all(read_input(spark, data_dir, "bronze_production"), RUN_TIME)
    return build_anchor_report(silver.table.read())


def silver_production_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create Silver, then recompute and upsert the countries affected by a batch of revisions."""
    records = read_input(spark, data_dir, "bronze_production")
    silver = SilverPanel(Warehouse.scratch(spark))
    silver.merge_current(records, PREVIOUS_RUN_TIME)
    silver.merge_current(
        records, RUN_TIME, read_input(spark, data_dir, "production_revisions")
    )
    return silver.gate().table.read()


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a Silver table by rebuilding it from the latest record per key."""
    records = read_input(spark, data_dir, "bronze_production")
    silver = SilverPanel(Warehouse.scratch(spark))
    silver.load_all(records, RUN_TIME)
    silver.rebuild(records, RUN_TIME, replace=True)
    return silver.gate().table.read()
