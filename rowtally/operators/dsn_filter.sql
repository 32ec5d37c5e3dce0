SELECT change_seq, target_db, target_table, row_id, dsn FROM replica_rows WHERE dsn = 'EAST'
