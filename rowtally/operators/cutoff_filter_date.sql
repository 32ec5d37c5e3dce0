SELECT row_id, source_schema, table_name, updated_at FROM source_rows WHERE CAST(updated_at AS DATE) <= CAST(TIMESTAMP '2026-04-30 12:00:00' AS DATE)
