SELECT unnest(if(offered.series_id IS NULL, kept, offered))
FROM bronze_exchange AS kept
FULL JOIN $bronze_exchange_load AS offered
    ON kept.series_id = offered.series_id AND kept.data_referencia = offered.data_referencia
