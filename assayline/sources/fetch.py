"""Download the CSV export of each series in the catalog, distributing the requests across executors."""

import sys
from collections.abc import Callable, Iterator
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.sources.scratch import materialize

# Takes a URL and a timeout in seconds, and returns the HTTP status and body. Either is None if unavailable.
HttpGet = Callable[[str, float], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = "series_id string, source_url string, http_status int, body string"


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request. Failures return a None body instead of raising, so one publisher cannot fail the job."""
    if not url.startswith(("http://", "https://")):
        return None, None
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def fetch_exports(
    catalog: DataFrame,
    fetched_at: datetime,
    connections: int = 8,
    timeout: float = 30,
    get: HttpGet = http_get,
) -> DataFrame:
    """Fetch one ``rate_downloads`` row per series, with at most ``connections`` concurrent requests.

    Responses are materialized before they are returned, because repeating the requests could give different results.
    ``download_id`` is a hash of the series ID and ``fetched_at``, so rerunning the same fetch produces the same IDs.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["source_url"].to_pylist()):
                status, body = get(url, timeout)
                response = batch.slice(index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield response.append_column("body", pa.array([body], pa.string()))

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    requests_df = catalog.select("series_id", "source_url").repartition(connections)
    return materialize(
        requests_df.mapInArrow(fetch_partition, _RESPONSE_SCHEMA).select(
            F.xxhash64("series_id", F.lit(fetched_at)).alias("download_id"),
            "series_id",
            "source_url",
            F.lit(fetched_at).alias("fetched_at"),
            "http_status",
            "body",
        )
    )
