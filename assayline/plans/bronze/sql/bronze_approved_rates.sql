SELECT * FROM $bronze_exchange_merge
WHERE series_id IN (SELECT series_id FROM $bronze_exchange_gate WHERE gate_passed)
