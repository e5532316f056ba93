SELECT 'bronze_exchange' AS job, (SELECT count(*) FROM $bronze_exchange_merge) AS stored_rows, count(*) AS checks,
    count(*) FILTER (NOT passed) AS checks_failed, if(checks_failed = 0, 'passed', 'reported') AS outcome
FROM $bronze_exchange_gate
UNION ALL
SELECT 'silver_production', total_rows, 12, failed, if(failed = 0, 'passed', 'blocked')
FROM (SELECT *, (SELECT count(*) FROM $silver_production_gate WHERE NOT passed) AS failed FROM $silver_preconditions)
WHERE passed
UNION ALL
SELECT 'silver_production', 0, 0, 0, 'aborted' FROM $silver_preconditions WHERE NOT passed
