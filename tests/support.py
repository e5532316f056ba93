"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from assayline.sources.inputs import SCHEMAS
from assayline.sql_specs import load_sql_spec


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows that have a key."""
    exact_values = [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]
    rounded_floats = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return (
        exact_values,
        rounded_floats,
        [f"{value + 0.0:.17e}" for value in row if isinstance(value, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_spec(actual: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the named SQL spec."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, load_sql_spec(spec_name))
    assert actual_table.schema.names == expected_table.schema.names
    assert actual.dtypes == [
        (f.name, f.dataType.simpleString())
        for f in from_arrow_schema(expected_table.schema, True)
    ]
    assert_rows_equal(actual_table, collect_tuples(expected_table))


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def largest_stage(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict of metrics for the stages run in the block, populated when the block exits.

    ``read`` and ``written`` are the maximum input and output row counts of any stage. ``shuffled`` is the total number
    of rows shuffled by all stages. ``per_task`` is the highest average of shuffle rows read per task in any stage.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = {}

    def get_next_job_id() -> int:
        return jvm_context.dagScheduler().numTotalJobs()

    def get_last_attempt(stage_id: int):
        """Return the stage's last attempt, or None if evicted. In long sessions Spark evicts skipped stages first."""
        try:
            return jvm_context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            return None

    first_job_id = get_next_job_id()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = [
        job
        for job in map(
            spark.sparkContext.statusTracker().getJobInfo,
            range(first_job_id, get_next_job_id()),
        )
        if job
    ]
    stages = [
        attempt
        for job in jobs
        for attempt in map(get_last_attempt, job.stageIds)
        if attempt is not None
    ]
    n_completed = sum(
        jvm_context.statusStore().job(job.jobId).numCompletedStages() for job in jobs
    )
    assert (
        sum(s.status().name() == "COMPLETE" for s in stages) >= n_completed
    ), "a stage that ran was forgotten"
    metrics |= {
        "read": max(s.inputRecords() for s in stages),
        "written": max(s.outputRecords() for s in stages),
    }
    metrics["shuffled"] = sum(
        s.shuffleWriteRecords() for s in {s.stageId(): s for s in stages}.values()
    )
    metrics["per_task"] = max(
        s.shuffleReadRecords() // max(s.numTasks(), 1) for s in stages
    )


class Stopped(Exception):
    """Raised to simulate a job crash."""


def inject_failure(target_class: type, method_name: str) -> AbstractContextManager:
    """Patch a method to raise ``Stopped``, simulating a job crash at that call."""
    return patch.object(target_class, method_name, side_effect=Stopped)
