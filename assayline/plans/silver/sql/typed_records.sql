-- The stored records and the batch of revisions, with their number and the first day of a valid period.
SELECT
    *,
    CASE WHEN regexp_full_match(value, '(?i) *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS figure,
    if(unit = 'TBPD', figure * 1000, figure) AS production_bpd,
    CASE WHEN regexp_full_match(period, '\d{4}-\d\d') AND period >= '0001'
        THEN try_cast(period || '-01' AS DATE) END AS period_date,
    year(period_date) * 12 + month(period_date) - 1 AS month_no
FROM (SELECT *, false AS in_batch FROM bronze_production UNION ALL SELECT *, true FROM production_revisions)
