WITH positive AS (FROM $panel WHERE production_bpd > 0),
medians AS (
    SELECT own.country_id, own.period, own.production_bpd, median(other.production_bpd) AS local_median
    FROM positive AS own
    JOIN positive AS other ON other.country_id = own.country_id AND abs(other.month_no - own.month_no) BETWEEN 1 AND 6
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, if(production_bpd > local_median, 'too_large', 'too_small') AS direction,
    if(production_bpd > local_median, production_bpd / 1000, production_bpd * 1000) AS suggested_bpd
FROM medians
WHERE production_bpd >= 100 * local_median OR production_bpd <= local_median / 100
