SELECT change_seq, target_db, target_table, row_id, op FROM replica_rows WHERE op NOT IN ('D')
