WITH rates AS (FROM $current_rates),
steady AS (
    SELECT series_id, data_referencia, valor_cambio
    FROM (
        SELECT *, list(valor_cambio) OVER (
            PARTITION BY series_id ORDER BY data_referencia ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
        ) AS around
        FROM rates
    )
    WHERE len(list_filter(around, lambda other: other < valor_cambio * 2 AND valor_cambio < other * 2)) >= 3
), shifts AS (
    SELECT series_id, data_referencia, round(fall)::INTEGER AS zeros
    FROM (
        SELECT *, log10(lag(valor_cambio) OVER (PARTITION BY series_id ORDER BY data_referencia))
            - log10(valor_cambio) AS fall
        FROM steady
    )
    WHERE pow(10, zeros - fall) BETWEEN 1 / 1.25 AND 1.25
)
SELECT series_id, data_referencia, valor_cambio, coalesce(zeros, 0) AS zeros_struck,
    valor_cambio / pow(10, coalesce(sum(zeros) OVER later_days, 0)) AS restated_rate
FROM rates LEFT JOIN shifts USING (series_id, data_referencia)
WINDOW later_days AS (
    PARTITION BY series_id ORDER BY data_referencia ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
