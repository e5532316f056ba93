WITH fetched AS (
    SELECT series_id, count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status <> 'accepted') AS refused,
        sum(raw_rows)::BIGINT AS lines, sum(gap_rows)::BIGINT AS gaps
    FROM $download_validation
    GROUP BY series_id
), merged AS (
    SELECT series_id, count(*) AS kept, min(data_referencia) AS first_date, max(data_referencia) AS last_date
    FROM $bronze_exchange_merge
    GROUP BY series_id
)
SELECT
    series_id,
    coalesce(accepted, 0) AS downloads_accepted,
    coalesce(refused, 0) AS downloads_refused,
    coalesce(lines, 0) AS raw_rows,
    coalesce(gaps, 0) AS gaps_dropped,
    coalesce(kept, 0) AS stored_rows,
    first_date,
    last_date,
    series_id IN (SELECT series_id FROM $bronze_exchange_gate WHERE gate_passed) AS gate_passed
FROM fetched FULL JOIN merged USING (series_id)
