SELECT c.side, c.system_name, c.table_name,
       CASE WHEN c.side = 'source' THEN (SELECT count(*) FROM source_rows r WHERE r.source_schema = c.system_name AND r.table_name = c.table_name)
            ELSE (SELECT count(*) FROM replica_rows r WHERE r.target_db = c.system_name AND r.target_table = c.table_name) END AS row_count
FROM (SELECT DISTINCT side, system_name, table_name FROM relation_catalog) c
