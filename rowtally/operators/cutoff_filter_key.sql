SELECT row_id, source_schema, table_name, change_key FROM source_rows WHERE change_key <= 20260430
