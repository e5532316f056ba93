SELECT * FROM $silver_builds WHERE build = 'current'
