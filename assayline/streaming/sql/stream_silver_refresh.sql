SELECT * FROM $silver_rebuild
