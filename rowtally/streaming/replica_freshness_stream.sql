SELECT target_db, target_table, count(*) AS rows, max(updated_at) AS max_updated,
       max(landed_at) AS max_landed, max(change_seq) AS max_seq
FROM replica_rows GROUP BY target_db, target_table
