WITH measures AS (
    SELECT
        series_id,
        count(*) FILTER (NOT is_carried_forward) AS quoted,
        min(data_referencia) AS first_date,
        max(data_referencia) AS last_date,
        count(*) FILTER (is_carried_forward AND isodow(data_referencia) <= 5) AS missing_weekdays,
        max(data_referencia - quoted_on)::INTEGER AS longest_gap_days,
        (max(last_date) OVER () - last_date)::INTEGER AS days_behind
    FROM $daily_rate_calendar
    GROUP BY series_id
)
SELECT series_id, coalesce(quoted, 0) AS rate_days, first_date, last_date, missing_weekdays, longest_gap_days,
    days_behind, coalesce(first_date <= DATE '2025-01-01', false) AS covers_minimum
FROM series_catalog LEFT JOIN measures USING (series_id)
