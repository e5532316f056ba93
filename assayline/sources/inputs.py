"""Input tables and their schemas. Each table is stored in the data directory as ``<name>.parquet``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# A job input: the name of a catalog table or view, or a DataFrame.
Source = str | DataFrame

_PRODUCTION_SCHEMA = (
    "record_id bigint, period string, country_id string, country_name string, value string, unit string, "
    "ingestion_timestamp timestamp, source string"
)

SCHEMAS = {
    "series_catalog": (
        "series_id string, country_id string, source_system string, source_url string, trust_tier string, "
        "gap_policy string, renamed_to string"
    ),
    "rate_downloads": (
        "download_id bigint, series_id string, source_url string, fetched_at timestamp, http_status int, body string"
    ),
    "rate_feed": "line_id bigint, series_id string, date_text string, value_text string, received_at timestamp",
    "bronze_exchange": (
        "series_id string, data_referencia date, valor_cambio double, source_system string, "
        "ingestion_timestamp timestamp, source_url string, trust_tier string, is_carried_forward boolean"
    ),
    "bronze_production": _PRODUCTION_SCHEMA,
    "production_revisions": _PRODUCTION_SCHEMA,
    "structural_breaks": "break_id bigint, country_id string, period string, event string, description string",
    "unit_factors": "unit string, bpd_factor double",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register an input table as a temporary view and return the view name."""
    view_name = f"{name}_{uuid4().hex}"
    read_input(spark, data_dir, name).createTempView(view_name)
    return view_name


def resolve_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source as a DataFrame, looking it up in the catalog if it is a name."""
    return spark.table(source) if isinstance(source, str) else source
