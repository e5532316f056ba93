"""Helpers for building and sharing a SparkSession. Library functions use whichever session they are passed."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def session_builder(app_name: str = "assayline") -> SparkSession.Builder:
    """Return a session builder, leaving the master, memory and partition count to ``spark-submit`` or the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # A small write to many partition directories should still use every core.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        # The jobs run many similar plans. Cache their generated code, and let the compiler resolve classes locally.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
