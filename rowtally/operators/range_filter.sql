SELECT row_id, source_schema, table_name, updated_at FROM source_rows WHERE updated_at BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-30 00:00:00'
