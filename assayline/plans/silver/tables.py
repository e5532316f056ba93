"""Table declarations for the panel job."""

from assayline.sources.declarations import Declaration, Partitioning

RAW_PRODUCTION = Declaration(
    comment="Bronze: monthly production records as they were reported.",
    columns="""
        record_id           BIGINT    NOT NULL COMMENT 'The record; ids follow arrival',
        period              STRING             COMMENT 'Merge key: the month, meant to be yyyy-MM',
        country_id          STRING             COMMENT 'Merge key: the country or reporting area',
        country_name        STRING             COMMENT 'Its name as reported',
        value               STRING             COMMENT 'Mean daily production as reported',
        unit                STRING             COMMENT 'The unit of the value',
        ingestion_timestamp TIMESTAMP NOT NULL COMMENT 'When the record was loaded',
        source              STRING             COMMENT 'The reporting channel'
    """,
    keys=("period", "country_id"),
    bucket_by="country_id",
)

# Partitioning by year and country would leave only twelve rows per partition. Partitioning by year and country bucket
# still allows partition pruning for merges and for reads of a single year or country.
SILVER_PRODUCTION = Declaration(
    comment="Silver: monthly production in barrels a day, with fills, changes and regimes.",
    columns="""
        period                STRING    COMMENT 'Merge key: the month, yyyy-MM',
        period_date           DATE      COMMENT 'Its first day',
        year                  INT       COMMENT 'Its year',
        month                 INT       COMMENT 'Its month of the year',
        country_id            STRING    COMMENT 'Merge key: the country or reporting area',
        country_name          STRING    COMMENT 'Its name as reported',
        production_bpd        DOUBLE    COMMENT 'Reported production in barrels a day',
        production_tbpd       DOUBLE    COMMENT 'The same in thousands',
        production_bpd_filled DOUBLE    COMMENT 'The reported figure, else the mean of the nearest two',
        is_interpolated       BOOLEAN   COMMENT 'Whether the figure was filled in',
        mom_change_bpd        DOUBLE    COMMENT 'Change from the previous row',
        mom_change_pct        DOUBLE    COMMENT 'The same in percent',
        yoy_change_pct        DOUBLE    COMMENT 'Percent change from twelve rows back',
        structural_break_flag STRING    COMMENT 'The regime of the month',
        is_structural_break   BOOLEAN   COMMENT 'Whether a regime begins in the month',
        bronze_timestamp      TIMESTAMP COMMENT 'When the source record was loaded',
        silver_timestamp      STRING    COMMENT 'ISO time of the run that wrote the row',
        source                STRING    COMMENT 'The reporting channel'
    """,
    keys=("country_id", "period"),
    partitioning=Partitioning("year"),
    sort_by=("country_id", "period"),
    bucket_by="country_id",
)

PANEL_GATE_RESULTS = Declaration(
    comment="The latest results of the Silver gate.",
    columns="""
        check_name  STRING  NOT NULL COMMENT 'The check',
        observed    DOUBLE           COMMENT 'What it measured; null if nothing could be',
        passed      BOOLEAN NOT NULL COMMENT 'Its verdict',
        gate_passed BOOLEAN NOT NULL COMMENT 'Whether the table passed every check'
    """,
    keys=("check_name",),
)
