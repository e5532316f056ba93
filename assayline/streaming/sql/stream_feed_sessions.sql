WITH instants AS (
    SELECT series_id, received_at, count(DISTINCT line_id) AS lines,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY series_id ORDER BY received_at)) AS pause
    FROM rate_feed
    WHERE series_id IS NOT NULL
    GROUP BY series_id, received_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > 96 * 3600000000) OVER (PARTITION BY series_id ORDER BY received_at) AS spell
    FROM instants
)
SELECT series_id, min(received_at) AS session_start, max(received_at) AS session_end, sum(lines)::BIGINT AS line_count,
    first(pause ORDER BY received_at) / 3600000000 AS silence_before_hours
FROM numbered
GROUP BY series_id, spell
