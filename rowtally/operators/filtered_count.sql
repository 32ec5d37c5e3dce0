SELECT c.system_name, c.table_name,
       (SELECT count(*) FROM source_rows r WHERE r.source_schema = c.system_name AND r.table_name = c.table_name AND r.updated_at <= TIMESTAMP '2026-04-30 12:00:00') AS row_count
FROM (SELECT DISTINCT system_name, table_name FROM relation_catalog WHERE side = 'source') c
