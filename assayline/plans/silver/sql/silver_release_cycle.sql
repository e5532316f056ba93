WITH runs AS (
    SELECT *, list_position(['clean', 'clean_revised', 'all_clean'], build) AS run,
        has_anchor AND len(failed_checks) = 0 AS released
    FROM $build_verdicts
    WHERE scope = 'table' AND run IS NOT NULL
)
SELECT runs.run, runs.total_rows AS candidate_rows, runs.failed_checks, runs.released, served.run AS serving_run,
    served.total_rows AS served_rows, served.total_bpd AS served_total_bpd
FROM runs LEFT JOIN runs AS served ON served.released AND served.run <= runs.run
QUALIFY row_number() OVER (PARTITION BY runs.run ORDER BY served.run DESC) = 1
