SELECT * EXCLUDE (build, in_batch, month_no, record_id) FROM $panel
