WITH formed AS {{catch_up_rows}} SELECT * FROM {{upserted_table}}
