"""Table definitions for the series job."""

from assayline.sources.declarations import Declaration, Partitioning

RATE_KEY = ("series_id", "data_referencia")

EXCHANGE_RATES = Declaration(
    comment="Bronze: daily exchange rates with their lineage, merged by series and date.",
    columns="""
        series_id           STRING    NOT NULL COMMENT 'Merge key: the id under which the series is published',
        data_referencia     DATE      NOT NULL COMMENT 'Merge key: the day quoted',
        valor_cambio        DOUBLE    NOT NULL COMMENT 'Local currency per dollar',
        source_system       STRING    NOT NULL COMMENT 'The publisher',
        ingestion_timestamp TIMESTAMP NOT NULL COMMENT 'When the rate was fetched',
        source_url          STRING    NOT NULL COMMENT 'The endpoint that was asked',
        trust_tier          STRING    NOT NULL COMMENT 'How far the publisher is trusted',
        is_carried_forward  BOOLEAN   NOT NULL COMMENT 'Whether the rate only repeats that of an earlier day'
    """,
    keys=RATE_KEY,
    partitioning=Partitioning("quote_year", "year(data_referencia)"),
    sort_by=RATE_KEY,
    bucket_by="series_id",
)

REJECTED_DOWNLOADS = Declaration(
    comment="Downloads that were not loaded.",
    columns="""
        download_id BIGINT    NOT NULL COMMENT 'Merge key: the refused download',
        series_id   STRING    NOT NULL COMMENT 'The series that was asked for',
        fetched_at  TIMESTAMP NOT NULL COMMENT 'When it was fetched',
        status      STRING    NOT NULL COMMENT 'Why it was refused'
    """,
    keys=("download_id",),
)

SERIES_GATE_RESULTS = Declaration(
    comment="The latest results of the Bronze gate.",
    columns="""
        series_id   STRING           COMMENT 'The series that was checked',
        check_name  STRING  NOT NULL COMMENT 'The check',
        observed    DOUBLE           COMMENT 'What it measured; null if nothing could be',
        passed      BOOLEAN NOT NULL COMMENT 'Its verdict',
        gate_passed BOOLEAN NOT NULL COMMENT 'Whether the series passed every check'
    """,
    keys=("series_id", "check_name"),
)
