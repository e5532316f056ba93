WITH closes AS (
    SELECT series_id, month_no, arg_max(valor_cambio, data_referencia) AS rate FROM $current_rates GROUP BY ALL
), positive AS (
    FROM $panel WHERE production_bpd > 0
), rate_changes AS (
    SELECT own.series_id, own.month_no, ln(own.rate / earlier.rate) AS change
    FROM closes AS own JOIN closes AS earlier ON earlier.series_id = own.series_id AND earlier.month_no = own.month_no - 1
), production_changes AS (
    SELECT own.country_id, own.month_no, ln(own.production_bpd / earlier.production_bpd) AS change
    FROM positive AS own
    JOIN positive AS earlier ON earlier.country_id = own.country_id AND earlier.month_no = own.month_no - 1
)
SELECT series_id, (rate.month_no - production.month_no)::INTEGER AS lag_months, country_id, count(*) AS pairs,
    CASE WHEN count(DISTINCT rate.change) > 1 AND count(DISTINCT production.change) > 1
        THEN corr(rate.change, production.change) END AS correlation
FROM rate_changes AS rate
JOIN series_catalog USING (series_id)
JOIN production_changes AS production USING (country_id)
WHERE rate.month_no - production.month_no BETWEEN 0 AND 3
GROUP BY 1, 2, 3
HAVING count(*) >= 12
