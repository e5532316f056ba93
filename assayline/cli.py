"""Load, clean and gate exchange-rate series and production panels on Spark.

An input is a Parquet path if it holds a slash, and else the name of a table in the session's catalog. The exit
status is 1 if a job is blocked by its gate or refuses to start, and 0 otherwise.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from assayline.operators.quality import GateError
from assayline.plans.audits.duplicates import duplicate_ratio
from assayline.plans.audits.merges import RAW_PANEL_TARGET, revise_raw_panel
from assayline.plans.bronze import load as bronze
from assayline.plans.bronze.backfill import Backfill
from assayline.plans.bronze.downloads import validate_downloads
from assayline.plans.bronze.repair import REPAIRED_TARGET, repair_duplicates
from assayline.plans.bronze.retries import get_series_to_retry
from assayline.plans.layers import PanelJob, SeriesJob, run_layers
from assayline.plans.silver import load as silver
from assayline.plans.silver.gate import require_preconditions
from assayline.plans.silver.panel import PANEL_KEY
from assayline.plans.silver.promotion import promote_clean_records
from assayline.plans.silver.retraction import Load, retract_load
from assayline.plans.silver.tables import RAW_PRODUCTION
from assayline.queries import discover_queries
from assayline.session import session_builder
from assayline.settings import read_settings
from assayline.sources.catalog import IncompatibleTableError
from assayline.sources.fetch import fetch_exports
from assayline.sources.inputs import SCHEMAS
from assayline.sources.scratch import materialize, working_copies
from assayline.sources.tables import Warehouse
from assayline.streaming.board import rate_board
from assayline.streaming.bronze import download_loader, quote_loader
from assayline.streaming.feed_gate import feed_gate
from assayline.streaming.feed_log import feed_log
from assayline.streaming.sessions import session_tracker
from assayline.streaming.silver import build_silver_refresh_job

log = logging.getLogger(__name__)

_INPUTS = {
    "downloads": "rate_downloads",
    "retry": "rate_downloads",
    "catalog": "series_catalog",
    "stored": "bronze_exchange",
    "production": "bronze_production",
    "revisions": "production_revisions",
}
_CATALOG_STREAMS = {
    "downloads": download_loader,
    "quotes": quote_loader,
    "gate": feed_gate,
}
_FEED_STREAMS = {"log": feed_log, "board": rate_board, "sessions": session_tracker}


def _get_spark() -> SparkSession:
    return session_builder().getOrCreate()


def _rows(options: Namespace, option: str) -> DataFrame | None:
    """The rows of the input that an option names; None if it was not given."""
    source = getattr(options, option)
    if source is None:
        return None
    return (
        _get_spark().read.schema(SCHEMAS[_INPUTS[option]]).parquet(source)
        if "/" in source
        else _get_spark().table(source)
    )


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_spark(), options.warehouse, options.schema, options.buckets)


def _list(options: Namespace) -> int:
    """Name the ready-made queries and say what each is for."""
    purposes = {
        name: getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    print("\n".join(f"{name}: {purpose}" for name, purpose in sorted(purposes.items())))
    return 0


def _query(options: Namespace) -> int:
    """Run a ready-made query on a folder of input tables."""
    rows = discover_queries()[options.name](_get_spark(), options.data)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)
    return 0


def _fetch(options: Namespace) -> int:
    """Fetch the CSV export of every catalogued series and add it to a folder of downloads."""
    catalog = _rows(options, "catalog")
    earlier = _rows(options, "retry")
    due = catalog if earlier is None else get_series_to_retry(earlier, catalog)
    fetch_exports(due, datetime.now(UTC), options.connections).write.mode(
        "append"
    ).parquet(options.output)
    return 0


def _series(options: Namespace) -> int:
    """Merge downloads into the Bronze table and gate it. A failed gate only warns."""
    downloads, catalog, stored = (
        _rows(options, name) for name in ("downloads", "catalog", "stored")
    )
    settings = read_settings(options.settings).series
    run = bronze.run_series_job(
        _warehouse(options), downloads, catalog, options.bronze_table, settings, stored
    )
    run.summary().orderBy("gate_passed", "series_id").show(truncate=False)
    return 0


def _backfill(options: Namespace) -> int:
    """Load a long history of downloads month by month. After a stop, run it again."""
    checked = materialize(
        validate_downloads(_rows(options, "downloads"), _rows(options, "catalog"))
    )
    Backfill(_warehouse(options), checked, options.bronze_table).run().orderBy(
        "batch_month"
    ).show(truncate=False)
    return 0


def _repair(options: Namespace) -> int:
    """Copy a Bronze table that appends have multiplied, leaving one row per key."""
    repair = repair_duplicates(
        _warehouse(options),
        _rows(options, "stored"),
        options.target,
        _rows(options, "catalog"),
    )
    print(
        f"{repair.table.read().count()} rows kept, {repair.set_aside.read().count()} set aside"
    )
    return 0


def _panel(options: Namespace) -> int:
    """Build the Silver table from production records, gate it and promote it if it passes."""
    warehouse = _warehouse(options)
    settings = read_settings(options.settings).panel
    records = _rows(options, "production")
    revisions = _rows(options, "revisions")
    run = silver.run_panel_job(
        warehouse,
        records,
        options.run_time,
        options.silver_table,
        settings,
        options.one_per_key,
        revisions,
    )
    run.gate.show(truncate=False)
    silver.build_anchor_report(run.table.read(), settings).show(truncate=False)
    stored = duplicate_ratio(run.table.read(), PANEL_KEY, run.table.name)
    stored.union(duplicate_ratio(records, PANEL_KEY, options.production)).show(
        truncate=False
    )
    run.enforce()
    return 0


def _revise(options: Namespace) -> int:
    """Merge a batch of revisions into the stored raw panel, so that later runs of the panel job start from it."""
    revisions = _rows(options, "revisions")
    inherited = _rows(options, "production")
    table = revise_raw_panel(_warehouse(options), revisions, inherited, options.target)
    print(f"{table.name} has {table.read().count()} rows")
    return 0


def _retract(options: Namespace) -> int:
    """Take one load out of the stored raw panel, repair the Silver table and gate it. A failed gate only warns."""
    warehouse = _warehouse(options)
    load = Load(options.source, options.start, options.end)
    panel = silver.SilverPanel(
        warehouse, options.silver_table, read_settings(options.settings).panel
    )
    run = retract_load(
        warehouse.table(options.raw_table, RAW_PRODUCTION),
        panel,
        load,
        options.run_time,
    )
    run.gate.show(truncate=False)
    return 0


def _rebuild(options: Namespace) -> int:
    """Replace the Silver table by one built from the newest record of each key, and gate it."""
    records = _rows(options, "production")
    settings = read_settings(options.settings).panel
    require_preconditions(records, settings)
    panel = silver.SilverPanel(_warehouse(options), options.silver_table, settings)
    panel.rebuild(records, options.run_time, replace=True)
    panel.gate().enforce()
    return 0


def _promote(options: Namespace) -> int:
    """Quarantine the records that would fail the Silver gate, rebuild the table from the rest and gate it."""
    records = _rows(options, "production")
    settings = read_settings(options.settings).panel
    require_preconditions(records, settings)
    run = promote_clean_records(
        _warehouse(options), records, options.run_time, options.silver_table, settings
    )
    run.gate.show(truncate=False)
    run.enforce()
    return 0


def _run(options: Namespace) -> int:
    """Run the series job and the panel job with their gates, each whatever becomes of the other."""
    settings = read_settings(options.settings)
    downloads, catalog, stored, production = (
        _rows(options, name)
        for name in ("downloads", "catalog", "stored", "production")
    )
    outcomes = run_layers(
        _warehouse(options),
        SeriesJob(downloads, catalog, stored, options.bronze_table, settings.series),
        PanelJob(
            production,
            options.run_time,
            options.silver_table,
            settings.panel,
            options.one_per_key,
        ),
    )
    for job, stored_rows, checks, failed, outcome in outcomes:
        print(
            f"{job}: {outcome}, {stored_rows} rows, {failed} of {checks} checks failed"
        )
    return int(any(outcome.stops_promotion for outcome in outcomes))


def _stream(options: Namespace) -> int:
    """Keep a table current from the Parquet files that arrive in a folder."""
    warehouse = _warehouse(options)
    if options.job in _FEED_STREAMS:
        job = _FEED_STREAMS[options.job](warehouse, options.target)
    elif options.job not in _CATALOG_STREAMS:
        job = build_silver_refresh_job(
            warehouse,
            options.run_time,
            options.target,
            read_settings(options.settings).panel,
        )
    elif options.catalog:
        job = _CATALOG_STREAMS[options.job](
            warehouse, _rows(options, "catalog"), options.target
        )
    else:
        raise SystemExit(f"the stream {options.job} needs --catalog")
    job.start(
        options.inbox, f"{warehouse.root}/_checkpoints/{job.table.name}", options.every
    ).awaitTermination()
    return 0


def _instant(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    given = datetime.fromisoformat(text)
    return given if given.tzinfo else given.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="seconds")
    shared = {
        "warehouse": {
            "required": True,
            "help": "the folder that holds the tables' files",
        },
        "schema": {
            "default": "assayline",
            "help": "the schema of tables whose name has none",
        },
        "buckets": {
            "type": int,
            "default": 8,
            "help": "the buckets of countries or series in a new table",
        },
        "settings": {"help": "a TOML file that overrides the business rules"},
        "downloads": {"required": True, "help": "input: the fetched CSV exports"},
        "catalog": {"required": True, "help": "input: the series catalog"},
        "production": {"required": True, "help": "input: the raw production records"},
        "stored": {
            "help": "input: Bronze rows of an older loader, with which a new table starts"
        },
        "bronze-table": {"default": bronze.DEFAULT_TARGET, "help": "the Bronze table"},
        "silver-table": {"default": silver.DEFAULT_TARGET, "help": "the Silver table"},
        "run-time": {
            "default": now,
            "help": "the ISO time with which rows are stamped; now by default",
        },
        "one-per-key": {
            "action": "store_true",
            "help": "load only the newest record of each country and month",
        },
    }
    parser = ArgumentParser(prog="assayline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[[Namespace], int], *names: str) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in names:
            added.add_argument(f"--{name}", **shared[name])
        return added

    tables = ("warehouse", "schema", "buckets")
    series = ("downloads", "catalog", "bronze-table")
    panel = ("production", "silver-table", "run-time")
    command(_run, *tables, *series, *panel, "stored", "one-per-key", "settings")
    command(_series, *tables, *series, "stored", "settings")
    command(_backfill, *tables, *series)
    command(_panel, *tables, *panel, "one-per-key", "settings").add_argument(
        "--revisions",
        help="input: a batch of revisions; only the countries that it touches are recomputed",
    )
    command(_rebuild, *tables, *panel, "settings")
    command(_promote, *tables, *panel, "settings")

    repair = command(_repair, *tables)
    repair.add_argument(
        "--stored", required=True, help="input: the Bronze rows to repair"
    )
    repair.add_argument(
        "--catalog", help="input: the series catalog, to restore lineage and flags from"
    )
    repair.add_argument("--target", default=REPAIRED_TARGET, help="the repaired table")

    revise = command(_revise, *tables)
    revise.add_argument(
        "--revisions", required=True, help="input: the batch of revisions"
    )
    revise.add_argument(
        "--production", help="input: the raw records with which a new table starts"
    )
    revise.add_argument("--target", default=RAW_PANEL_TARGET, help="the raw panel")

    retract = command(_retract, *tables, "silver-table", "run-time", "settings")
    retract.add_argument(
        "--source", required=True, help="the reporting channel of the faulty load"
    )
    retract.add_argument(
        "--start",
        required=True,
        type=_instant,
        help="when the load began, as an ISO date or time",
    )
    retract.add_argument(
        "--end", required=True, type=_instant, help="the first instant after it"
    )
    retract.add_argument("--raw-table", default=RAW_PANEL_TARGET, help="the raw panel")

    fetch = command(_fetch, "catalog")
    fetch.add_argument(
        "--output", required=True, help="the Parquet folder of downloads"
    )
    fetch.add_argument(
        "--retry",
        help="input: earlier downloads; skip the series whose last one was accepted",
    )
    fetch.add_argument(
        "--connections",
        type=int,
        default=8,
        help="how many requests may be open at a time",
    )

    stream = command(_stream, *tables, "run-time", "settings")
    stream.add_argument("job", choices=[*_CATALOG_STREAMS, *_FEED_STREAMS, "silver"])
    stream.add_argument(
        "--inbox", required=True, help="the folder in which the files arrive"
    )
    stream.add_argument("--target", required=True, help="the table to keep current")
    stream.add_argument(
        "--catalog",
        help=f"input: the series catalog, for {', '.join(_CATALOG_STREAMS)}",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument(
        "--data",
        required=True,
        help="the folder that holds the input tables as <name>.parquet",
    )
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )
    command(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        with working_copies():
            return options.action(options)
    except (GateError, IncompatibleTableError) as error:
        log.error("%s", error)
        return 1
