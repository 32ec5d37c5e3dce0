SELECT row_id, source_schema, table_name, updated_at FROM source_rows WHERE date_trunc('second', updated_at) <= date_trunc('second', TIMESTAMP '2026-04-30 12:00:00')
