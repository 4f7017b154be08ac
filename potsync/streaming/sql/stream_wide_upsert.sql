WITH formed AS {{wide_table_build}} SELECT * FROM {{upserted_table}}
