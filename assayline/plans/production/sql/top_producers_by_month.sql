WITH ranked AS (
    SELECT period, month_no, country_id, production_bpd,
        (row_number() OVER (PARTITION BY period ORDER BY production_bpd DESC, country_id))::INTEGER AS place,
        100 * production_bpd / nullif(sum(production_bpd) OVER (PARTITION BY period), 0) AS share_pct
    FROM $panel
    WHERE production_bpd BETWEEN 0 AND 20000000
)
SELECT own.period, own.place, own.country_id, own.production_bpd, own.share_pct, earlier.place AS place_year_before
FROM ranked AS own
LEFT JOIN ranked AS earlier ON earlier.country_id = own.country_id AND earlier.month_no = own.month_no - 12
WHERE own.place <= 10
