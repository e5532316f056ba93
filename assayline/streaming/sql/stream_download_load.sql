SELECT * FROM $bronze_exchange_load
