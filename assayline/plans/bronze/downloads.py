"""Parse and validate downloaded CSV exports, and detect changes between fetches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions import csv_text
from assayline.operators.ordered import OrderedGroups, lag
from assayline.operators.rows import ensure_min_parallelism
from assayline.operators.skew import join_salted
from assayline.sources.inputs import read_input
from assayline.sources.landing import EXPORT_SCHEMA, land_exports, read_exports
from assayline.sources.scratch import materialize, new_scratch_path

ACCEPTED = "accepted"
FETCH_ORDER = ("fetched_at", "download_id")
_MIN_HTTP_ERROR_STATUS = 400


def is_fetch_successful() -> Column:
    """Return whether the request succeeded. Evaluates to null for timeouts, which have no HTTP status."""
    return F.col("http_status") < _MIN_HTTP_ERROR_STATUS


def is_accepted() -> Column:
    """Return whether a row from ``validate_downloads`` may be loaded."""
    return F.col("status") == ACCEPTED


def validate_downloads(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate each download, accepting or rejecting it as a whole.

    ``status`` is the first match among ``http_error``, ``unknown_series``, ``empty``, ``bad_date`` (on any line),
    ``repeated_date`` (among lines with a rate) and ``accepted``. Accepted downloads also get line counts, date ranges
    for their rates and for all lines, and ``quotes``: the array of lines with a non-null rate. Each body is
    validated within its own row, so individual lines are never shuffled.
    """
    lines, quotes = F.col("lines"), F.col("quotes")
    line_dates = lines["data_referencia"]
    quote_dates = quotes["data_referencia"]
    content_status = (
        F.when(lines.isNull() | (F.size(lines) == 0), "empty")
        .when(F.exists(line_dates, F.isnull), "bad_date")
        .when(F.size(F.array_distinct(quote_dates)) < F.size(quotes), "repeated_date")
        .otherwise(ACCEPTED)
    )
    content_columns = {
        "raw_rows": F.size(lines).cast("bigint"),
        "gap_rows": (F.size(lines) - F.size(quotes)).cast("bigint"),
        "valid_rows": F.size(quotes).cast("bigint"),
        "first_date": F.array_min(quote_dates),
        "last_date": F.array_max(quote_dates),
        "first_line_date": F.array_min(line_dates),
        "last_line_date": F.array_max(line_dates),
        "quotes": quotes,
    }
    status = F.when(
        is_fetch_successful(),
        F.when(F.col("catalogued"), F.col("content_status")).otherwise(
            "unknown_series"
        ),
    ).otherwise("http_error")
    publishers = catalog.select(
        "series_id", "source_system", "trust_tier", F.lit(True).alias("catalogued")
    )
    parsed_df = (
        downloads.withColumn(
            "lines",
            F.when(
                is_fetch_successful(),
                csv_text.parse_csv_rows(F.col("body"), EXPORT_SCHEMA),
            ),
        )
        .withColumn(
            "quotes", F.filter(lines, lambda line: line["valor_cambio"].isNotNull())
        )
        .withColumns({"content_status": content_status, **content_columns})
    )
    return (
        join_salted(parsed_df, publishers, "series_id", "left")
        .withColumn("status", status)
        .select(
            *[
                "download_id",
                "series_id",
                "source_url",
                "fetched_at",
                "source_system",
                "trust_tier",
                "status",
            ],
            *[
                F.when(is_accepted(), F.col(name)).alias(name)
                for name in content_columns
            ],
        )
    )


def diff_downloads(validated_df: DataFrame) -> DataFrame:
    """Return the dates ``added``, ``revised`` or ``withdrawn`` between consecutive accepted downloads of a series.

    Only dates within the later download's date range are compared, because it may contain only recent history.
    """
    accepted_df = materialize(validated_df).filter(is_accepted())
    download_pairs = (
        OrderedGroups.of_any_size(
            accepted_df.select("series_id", *FETCH_ORDER), ["series_id"], FETCH_ORDER
        )
        .measure(previous_download_id=lag("download_id"))
        .rows()
        .select("download_id", "previous_download_id")
    )
    previous_df = accepted_df.select(
        F.col("download_id").alias("previous_download_id"),
        F.col("quotes").alias("old_quotes"),
    )
    rate_pairs_by_date = F.map_zip_with(
        F.map_from_entries("old_quotes"),
        F.map_from_entries("quotes"),
        lambda _, old, new: F.struct(old.alias("old_value"), new.alias("new_value")),
    )
    old = F.col("rates.old_value")
    new = F.col("rates.new_value")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        download_pairs.join(previous_df, "previous_download_id")
        .join(accepted_df, "download_id")
        .select("*", F.explode(rate_pairs_by_date).alias("data_referencia", "rates"))
        .filter(
            F.col("data_referencia").between(
                F.col("first_line_date"), F.col("last_line_date")
            )
        )
        .filter(~old.eqNullSafe(new))
        .withColumn("change_type", change_type)
        .select(
            "download_id",
            "data_referencia",
            "series_id",
            "previous_download_id",
            "change_type",
            "rates.*",
        )
    )


def detect_header_drift(downloads: DataFrame) -> DataFrame:
    """Classify each header's drift from the previous one in its series: ``first``, ``width``, ``names`` or ``none``."""
    current = F.col("header_fields")
    previous = F.col("previous_fields")
    fetched_df = downloads.filter(is_fetch_successful())
    headers = fetched_df.select(
        "series_id",
        *FETCH_ORDER,
        csv_text.header_fields(F.col("body")).alias("header_fields"),
    )
    drift = (
        F.when(previous.isNull(), "first")
        .when(F.size(current) != F.size(previous), "width")
        .when(current != previous, "names")
        .otherwise("none")
    )
    return (
        OrderedGroups.of_any_size(
            materialize(headers).filter(current.isNotNull()), ["series_id"], FETCH_ORDER
        )
        .measure(previous_fields=lag("header_fields"))
        .rows()
        .select("download_id", "series_id", current, previous, drift.alias("drift"))
    )


def read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the downloads in ``data_dir``. Small inputs are repartitioned, as parsing costs far more than shuffling."""
    return ensure_min_parallelism(read_input(spark, data_dir, "rate_downloads"))


def read_validated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``validate_downloads`` on the input tables in ``data_dir``."""
    return validate_downloads(
        read_downloads(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def download_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded CSV and count its lines and gaps."""
    return read_validated_downloads(spark, data_dir).select(
        "download_id",
        "series_id",
        "status",
        "raw_rows",
        "gap_rows",
        "valid_rows",
        "first_date",
        "last_date",
    )


def download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rates each download added, revised or withdrew relative to the previous one in its series."""
    return diff_downloads(read_validated_downloads(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to a publisher's CSV header, which loading by column position would hide."""
    return detect_header_drift(read_input(spark, data_dir, "rate_downloads"))


def landing_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write response bodies to a landing folder as CSV files and read them back by column position."""
    landing_dir = new_scratch_path(spark, "landing")
    land_exports(
        read_downloads(spark, data_dir).filter(
            is_fetch_successful() & F.isnotnull("body")
        ),
        landing_dir,
    )
    return read_exports(spark, landing_dir)
