SELECT target_db, target_table, op, count(*) AS rows, count(DISTINCT row_id) AS keys FROM replica_rows GROUP BY ALL
