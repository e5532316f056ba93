"""Run the series and panel jobs with their quality gates and report their outcomes."""

import logging
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayline.plans.bronze import load as bronze
from assayline.plans.bronze.downloads import read_downloads
from assayline.plans.silver import load as silver
from assayline.plans.silver.gate import PreconditionError
from assayline.session import run_concurrently
from assayline.settings import PANEL, RUN_TIME, SERIES, PanelSettings, SeriesSettings
from assayline.sources.declarations import Declaration
from assayline.sources.inputs import Source, read_input
from assayline.sources.tables import Warehouse

log = logging.getLogger(__name__)

_JOB_OUTCOMES = Declaration(
    comment="How each job ended.",
    columns="job STRING, stored_rows BIGINT, checks BIGINT, checks_failed BIGINT, outcome STRING",
)


class JobOutcome(NamedTuple):
    """A job's final status: ``passed``, ``reported`` (gate warning), ``blocked`` (gate failure) or ``aborted``."""

    job: str
    stored_rows: int
    checks: int
    checks_failed: int
    outcome: str

    @property
    def stops_promotion(self) -> bool:
        """Whether this outcome blocks promotion to downstream layers."""
        return self.outcome in ("blocked", "aborted")


@dataclass(frozen=True)
class SeriesJob:
    """Configuration for the series job, whose quality gate only warns on failure."""

    downloads: Source
    catalog: Source
    inherited: Source | None = None
    target: str = bronze.DEFAULT_TARGET
    settings: SeriesSettings = SERIES

    def run(self, warehouse: Warehouse) -> JobOutcome:
        """Load the Bronze table and run its quality gate."""
        run = bronze.run_series_job(
            warehouse,
            self.downloads,
            self.catalog,
            self.target,
            self.settings,
            self.inherited,
        )
        outcome = "reported" if run.tally.failed else "passed"
        return JobOutcome(
            "bronze_exchange",
            run.table.read().count(),
            run.tally.checks,
            run.tally.failed,
            outcome,
        )


@dataclass(frozen=True)
class PanelJob:
    """Configuration for the panel job, whose quality gate blocks promotion on failure."""

    source: Source
    run_time: str
    target: str = silver.DEFAULT_TARGET
    settings: PanelSettings = PANEL
    one_per_key: bool = False

    def run(self, warehouse: Warehouse) -> JobOutcome:
        """Load the Silver table and run its quality gate."""
        try:
            run = silver.run_panel_job(
                warehouse,
                self.source,
                self.run_time,
                self.target,
                self.settings,
                self.one_per_key,
            )
        except PreconditionError as error:
            log.error("%s", error)
            return JobOutcome("silver_production", 0, 0, 0, "aborted")
        outcome = "blocked" if run.tally.failed else "passed"
        return JobOutcome(
            "silver_production",
            run.table.read().count(),
            run.tally.checks,
            run.tally.failed,
            outcome,
        )


def run_layers(warehouse: Warehouse, *jobs: SeriesJob | PanelJob) -> list[JobOutcome]:
    """Run all jobs concurrently, even if some fail. Safe to rerun after an interrupted or completed run.

    If any job raises an exception, the first one is re-raised after the remaining jobs finish.
    """
    return run_concurrently(
        warehouse.spark, *[partial(job.run, warehouse) for job in jobs]
    )


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the series job and the panel job with their quality gates, and report each outcome."""
    catalog, rates, production = [
        read_input(spark, data_dir, name)
        for name in ("series_catalog", "bronze_exchange", "bronze_production")
    ]
    jobs = SeriesJob(
        read_downloads(spark, data_dir), catalog, inherited=rates
    ), PanelJob(production, RUN_TIME)
    outcomes = run_layers(Warehouse.scratch(spark), *jobs)
    return reduce(
        DataFrame.union, [_JOB_OUTCOMES.row(spark, outcome) for outcome in outcomes]
    )
