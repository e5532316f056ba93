SELECT * EXCLUDE (build, in_batch, month_no, record_id) FROM $silver_builds WHERE build = 'raw'
